"""Column functions and landing-drop helpers on small rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from medledger.functions.dates import iso_date, month_label, utc_date, year_range
from medledger.functions.keys import prefixed_key, qualified_key
from medledger.functions.money import cents_sum, money
from medledger.sources.landing import normalize_header, read_landing_csv, tag_by_path


def test_qualified_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("7", "hos-a"), (None, "hos-a"), ("7", None)], "id string, src string")
    assert [r[0] for r in df.select(qualified_key("id", "src")).collect()] == ["7-hos-a", None, None]


def test_prefixed_key_defaults_for_other_and_null_sources(spark):
    df = spark.createDataFrame([("P1", "hos-a"), ("P1", "hos-b"), ("P1", None), (None, "hos-a")], "id string, src string")
    got = [r[0] for r in df.select(prefixed_key("id", "src", {"hos-a": "H1-"}, "H2-")).collect()]
    assert got == ["H1-P1", "H2-P1", "H2-P1", None]


def test_iso_date_accepts_only_year_month_day(spark):
    texts = ["2024-03-05", " 2024-03-05 ", "03/05/2024", "not-a-date", "2024-02-30", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 5, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 3, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_year_range_is_pushed_to_parquet(spark, tmp_path):
    path = str(tmp_path / "d")
    spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2023, 12, 31),)], "d date").write.parquet(path)
    df = spark.read.parquet(path).filter(year_range("d", 2024))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        df.explain()
    plan = plan.getvalue()
    assert "GreaterThanOrEqual(d,2024-01-01)" in plan and "LessThan(d,2025-01-01)" in plan
    assert df.count() == 1


def test_month_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    assert [r[0] for r in df.select(month_label("d")).collect()] == ["202403", None]


def test_cents_sum_is_exact_and_null_when_all_null(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", None)], "g string, v double")
    got = dict(df.groupBy("g").agg(money(cents_sum("v")).alias("s")).collect())
    assert got == {"a": 0.3, "b": None}


def test_tag_by_path_is_case_sensitive(spark):
    paths = ["in/hospital1/x.csv", "in/hospital2/x.csv", "in/Hospital1/x.csv", "in/manual/x.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rules = (("hospital1", "hosa"), ("hospital2", "hosb"))
    assert [r[0] for r in df.select(tag_by_path(F.col("p"), rules)).collect()] == ["hosa", "hosb", None, None]


def test_normalize_header():
    assert normalize_header("CPT Codes") == "cpt_codes"
    assert normalize_header("Code Status") == "code_status"
    assert normalize_header(" Padded ") == "_padded_"


def test_landing_csv_rejects_reordered_headers(spark, tmp_path):
    good = tmp_path / "hospital1"
    good.mkdir()
    (good / "a.csv").write_text("a,b\n1,2\n")
    bad = tmp_path / "hospital2"
    bad.mkdir()
    (bad / "b.csv").write_text("b,a\n3,4\n")
    ok = read_landing_csv(spark, str(good), ["a", "b"]).collect()
    assert [(r["a"], r["b"]) for r in ok] == [("1", "2")]
    assert ok[0]["source_file"].endswith("hospital1/a.csv")
    try:
        read_landing_csv(spark, [str(good), str(bad)], ["a", "b"]).collect()
    except Exception as err:
        assert "CSV header does not conform to the schema" in str(err) or "header" in str(err).lower()
    else:
        raise AssertionError("reordered headers were accepted")


def test_configure_applies_settings_and_overrides():
    from pyspark.sql import SparkSession

    from medledger.session import configure, recommended_settings

    class Recorder:
        def __init__(self):
            self.settings = {}

        def config(self, name, value):
            self.settings[name] = value
            return self

    # ``configure`` only calls ``config`` on the builder; a recorder stands in for it.
    got = configure(Recorder(), **{"spark.sql.shuffle.partitions": "16", "spark.sql.files.maxPartitionBytes": None})
    assert got.settings["spark.sql.adaptive.enabled"] == "true"
    assert got.settings["spark.sql.shuffle.partitions"] == "16"
    assert "spark.sql.files.maxPartitionBytes" not in got.settings
    assert set(got.settings) == set(recommended_settings()) - {"spark.sql.files.maxPartitionBytes"}
    assert isinstance(SparkSession.builder, SparkSession.Builder)
