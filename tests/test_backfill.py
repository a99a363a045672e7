"""Rate backfill: stops at the first failed day and replaces bodies on a refetch."""

import datetime as dt
import sys

from pyspark import cloudpickle

from fxledger.sources.backfill import backfill_rates

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MISSING_DAY = dt.date(2024, 1, 4)


def fake_fetch(day, base):
    # Made-up service: every day answers except one.
    if day == MISSING_DAY:
        return 404, None
    return 200, '{"base": "%s", "date": "%s", "rates": {"EUR": 0.9}}' % (base, day)


def test_stops_at_first_failure_and_replaces(spark, scratch):
    landed = backfill_rates(
        spark, "2024-01-01", "2024-01-10", "USD", fake_fetch, f"{scratch}/landing", f"{scratch}/f1", concurrency=3
    )
    days = sorted(r["date"] for r in landed.collect())
    assert days == [dt.date(2024, 1, d) for d in (1, 2, 3)]
    again = backfill_rates(
        spark, "2024-01-01", "2024-01-03", "USD", fake_fetch, f"{scratch}/landing", f"{scratch}/f2"
    )
    rows = again.collect()
    assert len(rows) == 3 and all(r["body"].startswith('{"base": "USD"') for r in rows)
    assert spark.read.parquet(f"{scratch}/landing").count() == 3


def test_no_request_follows_a_failed_block(spark, scratch):
    import os

    log = scratch.removeprefix("file:") + "-requests"
    os.makedirs(log)

    def counted(day, base):
        open(f"{log}/{day}", "w").close()
        return fake_fetch(day, base)

    landed = backfill_rates(
        spark, "2024-01-01", "2024-03-31", "USD", counted, f"{scratch}/l", f"{scratch}/f", 2, block_days=6
    )
    assert landed.count() == 3
    # The first task of the block has days 1 to 3; the other one stops at day 4.
    assert sorted(os.listdir(log)) == [f"2024-01-0{d}" for d in (1, 2, 3, 4)]


def test_landed_bodies_feed_the_rate_table(spark, scratch):
    from fxledger.operators import rates
    from fxledger.sources.backfill import landed_rate_objects

    backfill_rates(spark, "2024-01-01", "2024-01-03", "EUR", fake_fetch, f"{scratch}/landing", f"{scratch}/f")
    table = rates.rate_table(landed_rate_objects(spark, f"{scratch}/landing"))
    got = sorted((str(r["date"]), r["currency"], r["rate"]) for r in table.collect())
    assert got == [(f"2024-01-0{d}", "EUR", 0.9) for d in (1, 2, 3)]


def test_rate_objects_from_a_folder_of_files(spark, scratch):
    import os

    from fxledger.operators import rates
    from fxledger.sources.tables import rate_objects_from_folder

    local = scratch.removeprefix("file:")
    os.makedirs(f"{local}/docs", exist_ok=True)
    for day in ("2024-01-01", "2024-01-02"):
        with open(f"{local}/docs/{day}.json", "w") as f:
            f.write('{\n "base": "USD",\n "rates": {"EUR": 0.9}\n}\n')
    with open(f"{local}/docs/_SUCCESS", "w") as f:
        f.write("")
    objs = rate_objects_from_folder(spark, f"{scratch}/docs", prefix="exchange_rates/")
    # Marker files such as _SUCCESS are hidden from Spark's file listing.
    assert sorted(r["path"] for r in objs.collect()) == [
        "exchange_rates/2024-01-01.json", "exchange_rates/2024-01-02.json"
    ]
    assert rates.rate_table(objs).count() == 4
