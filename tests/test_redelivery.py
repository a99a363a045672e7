"""Drop files that branches send again, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
from itertools import permutations

from fxledger import queries
from fxledger.plans import feed
from fxledger.schema import FEED_COLUMNS, FEED_RESENDS_SCHEMA, RATE_OBJECTS_SCHEMA
from tests import brute_feed
from tests.compare import diff

H = brute_feed.HEADER
ONE, TWO = "branch_1/txn_2024-11-29.csv", "branch_2/txn_2024-11-29.csv"
FIRST, SECOND = dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 5)


def row(account: int, day: int, amount: str = "10") -> str:
    return f"{account},2024-11-{day},Rent,,x,{amount},EUR,0,,5"


# Made-up deliveries.  The first branch moves the only row of the 28th to the 27th, then
# mends a broken line and drops its row of the 29th.
DELIVERIES = [
    [(ONE, None, 1, H), (ONE, None, 2, row(1, 28)), (ONE, None, 3, row(2, 29)), (ONE, None, 4, "broken")],
    [(TWO, None, 1, H), (TWO, None, 2, row(3, 29)), (TWO, None, 3, row(3, 29)), (TWO, None, 4, row(4, 30))],
    [(ONE, FIRST, 1, H), (ONE, FIRST, 2, row(1, 27)), (ONE, FIRST, 3, "broken"), (ONE, FIRST, 4, row(2, 29))],
    [(ONE, SECOND, 1, "," + H), (ONE, SECOND, 2, "0," + row(1, 27)), (ONE, SECOND, 3, "1," + row(5, 27, "20"))],
]
CURRENT = [
    (ONE, 2, SECOND, 1, 27, 20.0),
    (ONE, 3, SECOND, 5, 27, 40.0),
    (TWO, 2, None, 3, 29, 20.0),
    (TWO, 3, None, 3, 29, 20.0),
    (TWO, 4, None, 4, 30, 20.0),
]


def objects(spark):
    body = '{"base": "USD", "rates": {"USD": 1, "EUR": 0.5}}'
    paths = [(f"exchange_rates/2024-11-{day}.json", body, None) for day in range(27, 31)]
    return spark.createDataFrame(paths, RATE_OBJECTS_SCHEMA)


def take_in(spark, delivery, root):
    return feed.run_feed_normalization(spark, spark.createDataFrame(delivery, FEED_RESENDS_SCHEMA), objects(spark), root)


def shown(rows):
    return sorted(
        ((r["file_name"], r["line_no"], r["sent"], r["Account_ID"], r["Date"].day, r["normalized_withdrawal"]) for r in rows.collect()),
        key=str,
    )


def test_any_order_of_deliveries_gives_the_newest_rows(spark, scratch):
    orders = [*permutations(DELIVERIES)][5::9]
    for number, order in enumerate(orders):
        root = f"{scratch}/{number}"
        for delivery in (*order, order[0]):
            processed = take_in(spark, delivery, root)
        assert shown(processed) == sorted(CURRENT, key=str)
        assert feed.read_quarantine(spark, f"{root}/typed", f"{root}/quarantine").count() == 0


def files(root: str) -> dict[str, set[str]]:
    """The data files of each processed date."""
    folder = f"{root.removeprefix('file:')}/processed"
    dates = [name for name in os.listdir(folder) if name.startswith("Date=")]
    return {name: {f for f in os.listdir(f"{folder}/{name}") if f.startswith("part-")} for name in dates}


def test_only_dates_with_changed_rows_are_written(spark, scratch):
    take_in(spark, DELIVERIES[0] + DELIVERIES[1], scratch)
    before = files(scratch)
    assert before.keys() == {"Date=2024-11-28", "Date=2024-11-29", "Date=2024-11-30"}
    processed = take_in(spark, DELIVERIES[2], scratch)
    after = files(scratch)
    assert after["Date=2024-11-30"] == before["Date=2024-11-30"]
    assert after["Date=2024-11-29"] != before["Date=2024-11-29"]
    # The only row of the 28th has moved.
    assert {r["Date"].day for r in processed.collect()} == {27, 29, 30}
    # A delivery that is known already changes no file.
    take_in(spark, DELIVERIES[2], scratch)
    assert files(scratch) == after


def test_a_stop_before_the_processed_rows_are_written_is_made_up_for(spark, scratch):
    take_in(spark, DELIVERIES[0] + DELIVERIES[1], scratch)
    lines = spark.createDataFrame(DELIVERIES[3], FEED_RESENDS_SCHEMA)
    feed.ingest_feed(spark, lines, f"{scratch}/typed", f"{scratch}/quarantine")
    # The next run has nothing new to take in.
    assert shown(take_in(spark, DELIVERIES[2], scratch)) == sorted(CURRENT, key=str)


def _typed(lines):
    """(file_name, line_no, ten values) of the clean rows, null amounts as 0."""
    rows, malformed, _ = brute_feed.parse(lines)
    bad = {(name, n) for name, n, _, _ in malformed}
    for name, n, *values in rows:
        cells = dict(zip(FEED_COLUMNS, values))
        for leg in ("Withdrawal", "Deposit"):
            cells[f"{leg}_amt"] = cells[f"{leg}_amt"] or 0.0
        legs = [cells[f"{leg}_amt"] != 0 and cells[f"{leg}_currency"] is None for leg in ("Withdrawal", "Deposit")]
        if (name, n) not in bad and not any(legs):
            yield name, n, tuple(cells.values())
