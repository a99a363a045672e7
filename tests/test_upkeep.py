"""Conversions and totals that follow the rate topic, with stops and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fxledger.operators import reports
from fxledger.operators.convert import convert_to_target, with_target_amounts
from fxledger.operators.quality import clean_rows
from fxledger.plans import feed
from fxledger.schema import FEED_LINES_SCHEMA, FEED_RESENDS_SCHEMA, RATE_MESSAGES_SCHEMA, TXN_SCHEMA
from fxledger.streaming import rates as rate_stream
from fxledger.streaming import upkeep
from tests import brute_feed
from tests.compare import diff

D1, D2, D3 = (dt.date(2024, 5, d) for d in (1, 2, 3))


def message(seq: int, day: dt.date, eur: float):
    """A made-up rate document."""
    value = f'{{"base": "USD", "date": "{day}", "rates": {{"USD": 1, "EUR": {eur}, "SGD": 2}}}}'
    return (str(day), value, seq, dt.datetime(2024, 5, 1) + dt.timedelta(hours=seq))


# Made-up messages: the second delivery corrects the first day and brings a stale and a repeated one.
MESSAGES = [[message(2, D1, 0.5), message(3, D2, 0.5)], [message(1, D1, 0.1), message(3, D2, 0.5), message(4, D1, 0.8)]]


@pytest.fixture
def clean(spark):
    rows = [
        (i, 7, day, "x", None, None, 10.0, currency, 0.0, None, 1.0)
        for i, (day, currency) in enumerate([(D1, "EUR"), (D1, "SGD"), (D2, "EUR"), (D3, "EUR"), (D3, "SGD"), (None, "EUR")])
    ]
    return clean_rows(spark.createDataFrame(rows, TXN_SCHEMA))


def drain(spark, clean, root):
    query = upkeep.start_conversion(rate_stream.read_message_stream(spark, f"{root}/topic"), clean, root)
    query.awaitTermination()


def send(spark, messages, root):
    spark.createDataFrame(messages, RATE_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/topic")


def converted(spark, root):
    rows = upkeep.read_converted(spark, f"{root}/converted").collect()
    return {r["row_id"]: (r["normalized_withdrawal"], r["rate_seq"]) for r in rows}


def files(root, store):
    folder = f"{root.removeprefix('file:')}/{store}"
    return {day: set(os.listdir(f"{folder}/{day}")) for day in os.listdir(folder) if day.startswith("Date=")}


def test_only_dates_with_a_newer_document_are_converted_again(spark, scratch, clean):
    send(spark, MESSAGES[0], scratch)
    drain(spark, clean, scratch)
    assert converted(spark, scratch) == {0: (40.0, 2), 1: (10.0, 2), 2: (40.0, 3), 3: (None, None), 4: (10.0, None)}
    before = files(scratch, "converted")
    send(spark, MESSAGES[1], scratch)
    drain(spark, clean, scratch)
    assert converted(spark, scratch) == {0: (25.0, 4), 1: (10.0, 4), 2: (40.0, 3), 3: (None, None), 4: (10.0, None)}
    after = files(scratch, "converted")
    assert {day for day in after if after[day] != before[day]} == {"Date=2024-05-01"}
    landed = rate_stream.read_landing(spark, f"{scratch}/landing")
    expected = convert_to_target(clean, rate_stream.stream_rate_table(landed)).select("row_id", "normalized_withdrawal")
    assert {r[0]: r[1] for r in expected.collect()} == {i: amount for i, (amount, _) in converted(spark, scratch).items()}


@pytest.mark.parametrize("step", ["replace_dates", "_note"])
def test_a_stop_at_any_step_changes_nothing_in_the_result(spark, scratch, clean, monkeypatch, step):
    send(spark, MESSAGES[0], scratch)
    drain(spark, clean, scratch)
    send(spark, MESSAGES[1], scratch)
    place = upkeep.storage if step == "replace_dates" else upkeep

    def stop(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(place, step, stop)
        with pytest.raises(Exception, match="made-up stop"):
            drain(spark, clean, scratch)
    drain(spark, clean, scratch)
    assert converted(spark, scratch)[0] == (25.0, 4)


def test_monthly_totals_equal_a_full_recomputation(spark, scratch):
    # Made-up drop files: the only row of account 2 moves to account 3 in a file sent again.
    name, header = "branch_1/txn_2024-05-02.csv", brute_feed.HEADER
    first = [(name, 1, header), (name, 2, "1,2024-05-01,a,,x,10,EUR,5,SGD,0"), (name, 3, "2,2024-05-02,b,,x,10,EUR,0,,0")]
    again = [(name, dt.datetime(2024, 6, 1), n, line.replace("2,2024-05-02", "3,2024-04-30")) for _, n, line in first]
    typed, landing, shares = (f"{scratch}/{part}" for part in ("typed", "landing", "shares"))
    steps = [
        (spark.createDataFrame(first, FEED_LINES_SCHEMA), MESSAGES[0]),
        (spark.createDataFrame(again, FEED_RESENDS_SCHEMA), MESSAGES[1]),
        (spark.createDataFrame(first, FEED_LINES_SCHEMA), MESSAGES[0]),
    ]
    changed = []
    for lines, messages in steps:
        feed.ingest_feed(spark, lines, typed, f"{scratch}/quarantine")
        rate_stream.merge_batch(spark.createDataFrame(messages, RATE_MESSAGES_SCHEMA), landing)
        changed.append(upkeep.update_shares(spark, typed, landing, shares))
        rates = rate_stream.stream_rate_table(rate_stream.read_landing(spark, landing))
        rows = feed.feed_validation_passed(feed.read_current(spark, typed))
        full = reports.account_monthly_totals(with_target_amounts(rows, rates, "SGD"))
        got = upkeep.monthly_totals(spark, shares)
        assert got.columns == full.columns
        assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in full.collect()])
    assert {r["Account_ID"] for r in got.collect()} == {1, 3}
    assert changed == [[D1, D2], [dt.date(2024, 4, 30), D1, D2], []]
