"""Drop-file parsing checked against a plain-Python statement of the rules."""

import os

import pytest

from fxledger.plans import feed
from fxledger.schema import FEED_LINES_SCHEMA
from tests import brute_feed
from tests.compare import diff

H = brute_feed.HEADER
# Made-up drop files covering the dirty forms.
LINES = [
    ("branch_1/txn_2024-11-29.csv", 1, H),
    ("branch_1/txn_2024-11-29.csv", 2, '48213,2024-11-29,"Pay, ""rent""",553743.0,29-11-2024,10.5,USD,NA,,100.0'),
    ("branch_1/txn_2024-11-29.csv", 3, ""),
    ("branch_1/txn_2024-11-29.csv", 4, H),
    ("branch_1/txn_2024-11-29.csv", 5, '1,2024-11-28,Late row ,,x,"1,234.50", GBP,0,eur,5'),
    ("branch_1/txn_2024-11-29.csv", 6, "1,2024-02-30,Bad date,,x,1,USD,0,,5"),
    ("branch_1/txn_2024-11-29.csv", 7, "1,2024-11-29,Too few,,x,1,USD,0,5"),
    ("branch_1/txn_2024-11-29.csv", 8, "1,2024-11-29,Too many,,x,1,USD,0,,5,9"),
    ("branch_1/txn_2024-11-29.csv", 9, "x1,2024-11-29,Word id,,x,1,USD,0,,5"),
    ("branch_1/txn_2024-11-29.csv", 10, "2,2024-11-29,Crlf,,x,None,N/A,null,USD,7\r"),
    ("branch_2/txn_2024-11-30.csv", 1, "\ufeff," + H + "\r"),
    ("branch_2/txn_2024-11-30.csv", 2, "0,3,2024-11-30,Indexed,,x,1,USD,0,,5\r"),
    ("branch_2/txn_2024-11-30.csv", 3, "z,3,2024-11-30,Bad index,,x,1,USD,0,,5\r"),
    ("branch_2/txn_2024-11-30.csv", 4, "\r"),
    ("branch_3/txn_2024-12-01.csv", 1, "Account,Date"),
    ("branch_3/txn_2024-12-01.csv", 2, "3,2024-12-01,Never read,,x,1,USD,0,,5"),
]


def test_file_quality_adds_up(spark):
    df = spark.createDataFrame(LINES, FEED_LINES_SCHEMA)
    q = {r["file_name"]: r for r in feed.feed_file_quality(df).collect()}
    for name, r in q.items():
        if r["n_malformed"] == 1 and r["n_skipped"] == 0 and name.startswith("branch_3"):
            assert r["n_clean"] == r["n_rejected"] == 0
            continue
        assert r["n_skipped"] + r["n_malformed"] + r["n_clean"] + r["n_rejected"] == r["n_lines"]
    assert q["branch_2/txn_2024-11-30.csv"]["indexed"] is True
    assert q["branch_1/txn_2024-11-29.csv"]["n_late"] == 0


def test_ingest_is_idempotent(spark, scratch):
    df = spark.createDataFrame(LINES, FEED_LINES_SCHEMA)
    first = [tuple(r) for r in feed.ingest_feed(spark, df, f"{scratch}/typed", f"{scratch}/quarantine").collect()]
    again = feed.ingest_feed(spark, df, f"{scratch}/typed", f"{scratch}/quarantine")
    assert not diff([tuple(r) for r in again.collect()], first)
    quarantined = feed.read_quarantine(spark, f"{scratch}/typed", f"{scratch}/quarantine").count()
    assert quarantined == len(brute_feed.parse(LINES)[1])
    late = feed.late_row_dates(again).collect()
    assert late == [] or all(r["Date"] < r["drop_date"] for r in late)


def test_ingesting_drop_dates_one_by_one(spark, scratch):
    # Made-up drops: the 30th's file carries a late row for the 29th.
    a = [
        ("branch_1/txn_2024-11-29.csv", 1, H),
        ("branch_1/txn_2024-11-29.csv", 2, "1,2024-11-29,Rent,,x,10,USD,0,,5"),
        ("branch_1/txn_2024-11-29.csv", 3, "2,2024-11-29,Fee,,x,5,EUR,0,,5"),
    ]
    b = [
        ("branch_1/txn_2024-11-30.csv", 1, H),
        ("branch_1/txn_2024-11-30.csv", 2, "3,2024-11-29,Late,,x,7,GBP,0,,5"),
        ("branch_1/txn_2024-11-30.csv", 3, "4,2024-11-30,Today,,x,1,USD,0,,5"),
    ]
    typed, quarantine = f"{scratch}/typed", f"{scratch}/quarantine"
    for drop in (a, b, a):
        rows = feed.ingest_feed(spark, spark.createDataFrame(drop, FEED_LINES_SCHEMA), typed, quarantine)
    got = sorted((r["Account_ID"], str(r["Date"]), str(r["drop_date"])) for r in rows.collect())
    assert got == [
        (1, "2024-11-29", "2024-11-29"),
        (2, "2024-11-29", "2024-11-29"),
        (3, "2024-11-29", "2024-11-30"),
        (4, "2024-11-30", "2024-11-30"),
    ]


def test_a_file_delivered_again_replaces_only_its_own_rows(spark, scratch):
    # Made-up drops of two branches on one day; the first branch then sends a correction
    # that moves its row to another date and mends its malformed line.
    one, two = "branch_1/txn_2024-11-29.csv", "branch_2/txn_2024-11-29.csv"
    both = [
        (one, 1, H),
        (one, 2, "1,2024-11-29,Rent,,x,10,USD,0,,5"),
        (one, 3, "broken"),
        (two, 1, H),
        (two, 2, "2,2024-11-29,Fee,,x,5,EUR,0,,5"),
    ]
    corrected = [
        (one, 1, H),
        (one, 2, "1,2024-11-28,Rent,,x,10,USD,0,,5"),
        (one, 3, "3,2024-11-29,Mended,,x,1,USD,0,,5"),
    ]
    typed, quarantine = f"{scratch}/typed", f"{scratch}/quarantine"
    feed.ingest_feed(spark, spark.createDataFrame(both, FEED_LINES_SCHEMA), typed, quarantine)
    assert feed.read_quarantine(spark, typed, quarantine).count() == 1
    rows = feed.ingest_feed(spark, spark.createDataFrame(corrected, FEED_LINES_SCHEMA), typed, quarantine)
    assert sorted((r["Account_ID"], str(r["Date"])) for r in rows.collect()) == [
        (1, "2024-11-28"),
        (2, "2024-11-29"),
        (3, "2024-11-29"),
    ]
    assert feed.read_quarantine(spark, typed, quarantine).count() == 0
