"""Publishing to catalog tables."""

from __future__ import annotations

import uuid

import pytest

from medledger.sources.catalog import append_table, refresh_table, register_tables, save_table

SCHEMA = "id string, amount decimal(18,2)"


def test_append_binds_by_name_and_refresh_replaces(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    path = str(tmp_path / name)
    df = spark.createDataFrame([(1.5, "a")], "amount double, id string")
    append_table(df, name, SCHEMA, path)
    append_table(df, name, SCHEMA, path)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [("a", 1.5), ("a", 1.5)]
    refresh_table(df, name, SCHEMA, path)
    refresh_table(df, name, SCHEMA, path)
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1.5)]
    spark.sql(f"DROP TABLE {name}")


def test_save_table_replaces(spark, tmp_path):
    name = f"s_{uuid.uuid4().hex[:8]}"
    save_table(spark.createDataFrame([("a", 1.0)], "id string, amount double"), name, str(tmp_path / name))
    save_table(spark.createDataFrame([("b", 2.0)], "id string, amount double"), name, str(tmp_path / name))
    assert [tuple(r) for r in spark.table(name).collect()] == [("b", 2.0)]
    spark.sql(f"DROP TABLE {name}")


def test_failed_replacement_leaves_the_table(spark, tmp_path):
    name = f"f_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([("a", 1)], "id string, n int")
    save_table(rows, name, str(tmp_path / name))
    for failing in (rows.selectExpr("id", "n / 0 as n"), rows.selectExpr("id", "raise_error('broken') as more")):
        with pytest.raises(Exception, match="zero|broken"):
            save_table(failing, name, str(tmp_path / name))
        assert [tuple(r) for r in spark.table(name).collect()] == [("a", 1)]
    save_table(spark.table(name).selectExpr("id", "n + 1 as n", "'new' as more"), name, str(tmp_path / name))
    assert [tuple(r) for r in spark.table(name).collect()] == [("a", 2, "new")]
    spark.sql(f"DROP TABLE {name}")


def test_register_tables(spark, small_dir):
    register_tables(spark, small_dir, ["load_config"])
    assert spark.sql("SELECT count(*) FROM load_config").first()[0] > 0
