"""Loading claims whose values may not fit."""

from __future__ import annotations

import datetime as dt

from medledger.plans import claims
from medledger.sources.landing import CLAIM_COLUMNS


def landed(spark, *rows):
    columns = [*CLAIM_COLUMNS, "source_file"]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_files_are_loaded_once_and_nothing_is_lost(spark, tmp_path):
    first = [
        {"ClaimID": "1", "ServiceDate": " 2024-02-29\n", "ClaimAmount": "-3.50", "Copay": " ", "source_file": "/hospital1/a.csv"},
        {"ClaimID": "2", "ServiceDate": "2023-02-29", "ClaimAmount": "1e3", "Copay": "", "source_file": "/hospital1/a.csv"},
    ]
    later = [{"ClaimID": "3", "ServiceDate": "02/01/2024", "source_file": "/other/b.csv"}, {"ClaimID": "4", "source_file": "/hospital2/c.csv"}]
    folder = str(tmp_path)
    claims.reload_claims(landed(spark, *first).limit(0), folder)

    def found():
        return sorted((r["ClaimID"], r["datasource"], r["ServiceDate"], r["ClaimAmount"], r["misfits"]) for r in claims.all_claims(spark).collect())

    for rows in (first, first, later, first + later):
        claims.append_claims(landed(spark, *rows), folder)
    expected = [
        ("1", "hosa", dt.date(2024, 2, 29), -3.5, []),
        ("2", "hosa", None, None, ["ServiceDate", "ClaimAmount"]),
        ("3", None, None, None, ["ServiceDate"]),
        ("4", "hosb", None, None, []),
    ]
    assert found() == expected
    assert [r["ServiceDate"] for r in spark.table(claims.REJECTED).orderBy("ClaimID").collect()] == ["2023-02-29", "02/01/2024"]
    claims.reload_claims(landed(spark, *first, *later), folder)
    assert found() == expected
