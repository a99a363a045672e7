"""Rate versions, conversion at the rates once known, and balance gaps, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fxledger import queries
from fxledger.operators.balances import balance_gaps, with_previous
from fxledger.operators.revisions import rate_versions
from fxledger.schema import POSTINGS_SCHEMA
from fxledger.sources.messages import decode_messages, flatten_revisions


def test_open_rate_versions_are_the_current_rates(spark, small_dir):
    open_ = queries.rate_version_history(spark, small_dir).where("valid_to is null")
    current = queries.stream_rate_table(spark, small_dir)
    assert {(r["date"], r["currency"], r["rate"]) for r in open_.collect()} == {
        (r["date"], r["currency"], r["rate"]) for r in current.collect()
    }


def test_versions_hold_the_rates_known_at_any_time(spark):
    # Made-up revisions of two dates, arriving late, at the same time, twice, or without a currency.
    rng = random.Random(6)
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    start = dt.datetime(2024, 1, 1)
    documents = [
        (seq, "k", rng.choice(days), "USD", {c: rng.choice([1.5, 2.0]) for c in "EG" if rng.random() < 0.7}, start + dt.timedelta(hours=rng.randrange(20)))
        for seq in range(40)
    ]
    documents += documents[:5]
    schema = "seq long, key string, date date, base string, rates map<string,double>, ts timestamp_ntz"
    decoded = spark.createDataFrame(documents, schema)
    versions = rate_versions(decoded).collect()
    for hour in range(21):
        at, known = start + dt.timedelta(hours=hour), {}
        for seq, _, date, _, rates, ts in documents:
            if ts <= at and seq > known.get(date, (-1,))[0]:
                known[date] = (seq, rates | {"USD": 1.0})
        expected = {(date, c, rate) for date, (_, rates) in known.items() for c, rate in rates.items()}
        in_effect = [v for v in versions if v["valid_from"] <= at and (v["valid_to"] is None or v["valid_to"] > at)]
        assert sorted((v["date"], v["currency"], v["rate"]) for v in in_effect) == sorted(expected)
    # Versions that follow each other directly differ in their rate.
    ends = {(v["date"], v["currency"], v["valid_to"]): v["rate"] for v in versions}
    assert all(ends.get((v["date"], v["currency"], v["valid_from"])) != v["rate"] for v in versions)
    assert all(v["first_seq"] in {d[0] for d in documents if d[5] == v["valid_from"]} for v in versions)


def test_rows_are_worth_what_was_known_when_their_file_arrived(spark, small_dir):
    decoded = decode_messages(spark.read.parquet(f"{small_dir}/rate_messages.parquet"))
    revisions = defaultdict(lambda: defaultdict(dict))
    for r in flatten_revisions(decoded).collect():
        revisions[r["date"]][(r["ts"], r["seq"])][r["currency"]] = r["rate"]

    def rates(date, at):
        known = [(seq, ts) for ts, seq in revisions.get(date, ()) if at is not None and ts <= at]
        return revisions[date][max(known)[::-1]] if known else {}

    rows = queries.feed_conversion_as_known(spark, small_dir).collect()
    amounts = {(r["file_name"], r["line_no"]): r for r in queries.feed_redelivery_rerun(spark, small_dir).collect()}
    assert len(rows) == len(amounts)
    differing = 0
    for row in rows:
        source = amounts[row["file_name"], row["line_no"]]
        day = dt.datetime.fromisoformat(row["file_name"][-14:-4]) + dt.timedelta(days=1)
        assert row["known_at"] == (source["sent"] or day)
        for kind, at in (("known", row["known_at"]), ("current", dt.datetime.max)):
            table = rates(row["Date"], at)
            for leg in ("Withdrawal", "Deposit"):
                amount, currency = source[f"{leg}_amt"], source[f"{leg}_currency"]
                own, target = table.get(currency), table.get("SGD")
                expected = amount if amount == 0 or currency == "SGD" else amount / own * target if own and target else None
                got = row[f"{kind}_{leg.lower()}"]
                assert got == expected or abs(got - expected) < 1e-9 * abs(expected)
        differing += row["known_withdrawal"] != row["current_withdrawal"]
    assert differing


def postings(n: int, seed: int = 7):
    """Made-up postings in any order, most of one account, some damaged."""
    rng, balances, rows = random.Random(seed), defaultdict(float), []
    for i in range(n):
        account = rng.choice([1, 1, 1, 1, 2, 3, None])
        out, in_ = rng.choice([None, 0.0, float("nan"), 5.25]), rng.choice([None, 0.0, 7.5])
        balances[account] += (in_ or 0.0) - (out if out == 5.25 else 0.0)
        shown = rng.choice([balances[account]] * 9 + [None, float("nan"), balances[account] + 1])
        if rng.random() < 0.95:
            rows.append((i * 3, account, dt.date(2024, 1, 1), out, in_, shown))
    rng.shuffle(rows)
    return rows


def is_number(x) -> bool:
    return x is not None and x == x


def test_balance_gaps_with_an_account_in_many_runs(spark):
    rows = postings(600)
    expected, last = [], {}
    for number, account, _, out, in_, balance in sorted(rows, key=lambda r: r[0]):
        if account is None:
            continue
        if account in last and is_number(balance) and is_number(last[account][1]):
            should = last[account][1] - (out if is_number(out) else 0) + (in_ if is_number(in_) else 0)
            if abs(balance - should) >= 0.005:
                expected.append((number, last[account][0], round(balance - should, 6)))
        last[account] = (number, balance)
    table = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    assert expected
    for run_length in (1 << 16, 50, 1):
        got = [(r["posting_id"], r["previous_posting_id"], round(r["gap"], 6)) for r in balance_gaps(table, run_length).collect()]
        assert sorted(got) == expected


def test_one_large_account_is_spread_over_tasks(spark):
    rows = [(i, 1, None, None, 1.0, float(i)) for i in range(20_000)]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    found = with_previous(spark.createDataFrame(rows, POSTINGS_SCHEMA), run_length=500)
    sizes = [r["count"] for r in found.groupBy(queries.F.spark_partition_id()).count().collect()]
    spark.conf.set(key, before)
    assert len(sizes) > 4 and max(sizes) < 10_000
