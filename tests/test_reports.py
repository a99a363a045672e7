"""Reports: distributed positions, top-k, monthly sketches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fxledger.operators import reports
from fxledger.operators.ranking import with_positions
from fxledger.queries import monthly_active_accounts_approx
from fxledger.streaming.rates import compare_with_files
from tests.conftest import data_root


def test_positions_follow_the_order_across_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.5, 3.0, rnd.random()])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    ranked = with_positions(df, [F.desc_nulls_last("v"), F.asc("id")]).collect()
    assert sorted(r["position"] for r in ranked) == list(range(1, 2001))
    by_pos = sorted(ranked, key=lambda r: r["position"])
    key = lambda r: (r["v"] is None, -(r["v"] or 0), r["id"])
    assert [r["id"] for r in by_pos] == [r["id"] for r in sorted(ranked, key=key)]


def test_top_accounts_breaks_ties_on_account(spark):
    avgs = spark.createDataFrame(
        [(3, 10.0, 1), (1, 10.0, 2), (2, 5.0, 1), (4, None, 0)], "Account_ID long, avg_monthly_deposit double, n_months long"
    )
    got = [(r["rank"], r["Account_ID"]) for r in reports.top_accounts(avgs, 2).collect()]
    assert got == [(1, 1), (2, 3)]


def test_active_accounts_estimate_within_five_percent(spark):
    data = f"{data_root()}/sf0.01"
    approx = {r["month"]: (r["approx_accounts"], r["n_rows"]) for r in monthly_active_accounts_approx(spark, data).collect()}
    from fxledger.operators import quality
    from fxledger.sources.tables import read_transactions

    clean = quality.clean_rows(read_transactions(spark, f"{data}/bank_txns.parquet")).where(F.col("Account_ID").isNotNull())
    exact = clean.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.count_distinct("Account_ID").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        est, rows = approx[r["month"]]
        assert rows == r["rows"]
        assert abs(est - r["n"]) <= 0.05 * r["n"]


def test_totals_of_made_up_rows(spark):
    """Values worked out by hand: two months, a null account, a leg that could not be converted."""
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    rows = [
        (1, dt.date(2024, 5, 3), 10.0, 0.0),
        (1, dt.date(2024, 5, 31), 2.5, 100.0),
        (1, dt.date(2024, 6, 1), None, 50.0),
        (2, dt.date(2024, 6, 30), -4.0, None),
        (None, dt.date(2024, 5, 9), 1.0, 1.0),
    ]
    sgd = spark.createDataFrame(rows, "Account_ID long, Date date, normalized_withdrawal double, normalized_deposit double")
    withdrawals = reports.monthly_leg_total(sgd, "normalized_withdrawal", "total")
    assert sorted(map(tuple, withdrawals.collect())) == [(may, 13.5, 3, 0), (june, -4.0, 2, 1)]
    deposits = reports.monthly_leg_total(sgd, "normalized_deposit", "total")
    assert sorted(map(tuple, deposits.collect())) == [(may, 101.0, 3, 0), (june, 50.0, 2, 1)]
    monthly = reports.account_monthly_totals(sgd)
    assert sorted(map(tuple, monthly.collect()), key=str) == [
        (1, may, 12.5, 100.0, 2, 0), (1, june, None, 50.0, 1, 1), (2, june, -4.0, None, 1, 1), (None, may, 1.0, 1.0, 1, 0)
    ]
    assert sorted(map(tuple, reports.avg_monthly_deposit(monthly).collect())) == [(1, 75.0, 2), (2, None, 0)]


def test_currency_mix_of_made_up_rows(spark):
    may = dt.date(2024, 5, 1)
    rows = [
        (dt.date(2024, 5, 3), 10.0, "EUR", 0.0, "USD"),
        (dt.date(2024, 5, 4), -2.0, "EUR", 7.0, "eur"),
        (dt.date(2024, 5, 5), 0.0, None, 1.0, "eur"),
    ]
    names = "Withdrawal_amt double, Withdrawal_currency string, Deposit_amt double, Deposit_currency string"
    mix = reports.monthly_currency_mix(spark.createDataFrame(rows, f"Date date, {names}"))
    assert sorted(map(tuple, mix.collect())) == [(may, "deposit", "eur", 2, 8.0), (may, "withdrawal", "EUR", 2, 8.0)]


def test_made_up_rates_of_the_stream_that_differ_from_the_files(spark):
    day, schema = dt.date(2024, 5, 1), "date date, currency string, rate double"
    stream = spark.createDataFrame([(day, "EUR", 0.9), (day, "GBP", 0.8), (day, "INR", 83.0), (day, "SGD", 1.3)], schema)
    files = spark.createDataFrame([(day, "EUR", 0.9), (day, "GBP", 0.7), (day, "SGD", 0.0), (day, "CHF", 1.0)], schema)
    assert sorted(map(tuple, compare_with_files(stream, files).collect())) == [
        (day, "GBP", 0.8, 0.7, "different"), (day, "INR", 83.0, None, "missing_in_files"), (day, "SGD", 1.3, 0.0, "different")
    ]
