"""Validation rules on hand-made rows: fill, flags, clean/rejected split."""

import math

from pyspark.sql import functions as F

from fxledger.operators import quality
from tests.rows import RUN, txns


def _by_id(df):
    return {r["row_id"]: r for r in df.collect()}


def test_flags_follow_non_zero_rule(spark):
    flags = _by_id(quality.flag_transactions(txns(spark)))
    expected = {5: (1, 0), 6: (0, 1), 7: (1, 1), 8: (0, 1), 13: (1, 0), 14: (0, 0), 4: (0, 0)}
    for row_id, (f1, f2) in expected.items():
        assert (flags[row_id]["flag1"], flags[row_id]["flag2"]) == (f1, f2), row_id
    # Null-dated rows are flagged too.
    assert (flags[17]["flag1"], flags[17]["flag2"]) == (0, 0)


def test_fill_replaces_null_nan_and_tokens(spark):
    filled = _by_id(quality.fill_amounts(txns(spark)))
    assert filled[14]["Withdrawal_amt"] == 0.0
    assert filled[2]["Withdrawal_amt"] == 0.0
    assert filled[13]["Withdrawal_currency"] is None
    assert filled[11]["Withdrawal_currency"] == "eur"
    assert filled[9]["Withdrawal_amt"] == -50.0


def test_clean_and_rejected_partition_the_dated_rows(spark):
    t = txns(spark)
    clean = {r["row_id"] for r in quality.clean_rows(t).collect()}
    rejected = {r["row_id"] for r in quality.rejected_rows(t).collect()}
    assert clean == {1, 2, 3, 4, 9, 10, 11, 12, 14, 15}
    assert rejected == {5, 6, 7, 8, 13, 16}
    assert not clean & rejected
    assert 17 not in clean | rejected
    # A row with both flags appears once.
    assert quality.rejected_rows(t).where("row_id = 7").count() == 1


def test_run_date_filter_keeps_only_that_day(spark):
    day = quality.run_date_filter(txns(spark), RUN)
    ids = {r["row_id"] for r in day.collect()}
    assert 16 not in ids and 17 not in ids and len(ids) == 15
    nan_row = day.where("row_id = 14").first()
    assert math.isnan(nan_row["Withdrawal_amt"])


def test_null_profile_counts_before_and_after(spark):
    prof = {r["column_name"]: (r["nulls_before"], r["nulls_after"]) for r in quality.null_profile(txns(spark)).collect()}
    assert len(prof) == 11
    # Withdrawal amounts: row 2 null, row 14 NaN; none missing after the fill.
    assert prof["Withdrawal_amt"] == (2, 0)
    # Currency tokens stay missing after the fill.
    before, after = prof["Withdrawal_currency"]
    assert before == after
    assert prof["Date"] == (1, 1)


def test_repeated_groups_report_copies_without_removing(spark):
    t = txns(spark)
    groups = quality.repeated_transaction_groups(t.withColumn("Transaction_details", F.lit("same")))
    rows = groups.collect()
    # Rows 1 and 15 are equal apart from row_id.
    assert any(r["first_row_id"] == 1 and r["last_row_id"] == 15 and r["n_rows"] == 2 for r in rows)
    assert t.count() == 17


def test_daily_quality_summary_adds_up(spark):
    for r in quality.daily_quality_summary(txns(spark)).collect():
        assert r["n_clean"] + r["n_withdrawal_only"] + r["n_deposit_only"] + r["n_both"] == r["n_rows"]


def test_repeated_groups_move_no_details(spark, small_dir):
    from fxledger import queries

    plan = queries.repeated_transaction_groups(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert "details_1" in exchange and "Transaction_details" not in exchange


def test_repeated_groups_tell_texts_of_equal_hash_apart(spark, monkeypatch):
    monkeypatch.setattr(quality, "_text_hashes", lambda text: {"details_1": F.lit(1), "details_2": F.lit(2)})
    one = txns(spark).where("row_id = 1").drop("row_id", "Transaction_details")
    texts = ["x", "y", None, "x", "z", None, "x"]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id long, Transaction_details string")
    groups = quality.repeated_transaction_groups(one.crossJoin(rows)).collect()
    assert {(r["first_row_id"], r["last_row_id"], r["n_rows"]) for r in groups} == {(0, 6, 3), (2, 5, 2)}
