"""Checks of running account balances.

A posting's balance should follow from the posting before it.  One account may hold a large
part of all postings, so predecessors are not looked up in one window per account: runs of
posting numbers are compared within themselves, and only the last posting of each run is
carried over to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Posting numbers in one run; an account has as many postings in it at most.
RUN_LENGTH = 1 << 16
TOLERANCE = 0.005


def with_previous(postings: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Add ``previous``, the number and balance of the account's posting before, null for its first."""
    this = F.struct("posting_id", "Balance_amt")
    in_runs = postings.withColumn("run", F.floor(F.col("posting_id") / run_length))
    ends = in_runs.groupBy("Account_ID", "run").agg(F.max_by(this, "posting_id").alias("end"))
    # One row for each run of an account.
    before = F.lag("end").over(Window.partitionBy("Account_ID").orderBy("run"))
    carried = ends.select("Account_ID", "run", before.alias("carried"))
    within = F.lag(this).over(Window.partitionBy("Account_ID", "run").orderBy("posting_id"))
    return (
        in_runs.withColumn("within", within)
        .join(carried, ["Account_ID", "run"])
        .withColumn("previous", F.coalesce("within", "carried"))
        .drop("run", "within", "carried")
    )


def _amount(name: str) -> Column:
    return F.when(F.col(name).isNull() | F.isnan(name), F.lit(0.0)).otherwise(F.col(name))


def balance_gaps(postings: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """Postings whose balance is not the one before, less the withdrawal, plus the deposit.

    Postings without an account are left out.  A missing balance, the posting's own or the one
    before, is not judged, and no older one stands in.
    """
    known = with_previous(postings.where(F.col("Account_ID").isNotNull()), run_length)
    expected = F.col("previous.Balance_amt") - _amount("Withdrawal_amt") + _amount("Deposit_amt")
    gap = F.col("Balance_amt") - F.col("expected_balance")
    return (
        known.withColumn("expected_balance", expected)
        .withColumn("gap", gap)
        .where(~F.isnan("gap") & (F.abs("gap") >= TOLERANCE))
        .select(
            "posting_id",
            "Account_ID",
            "Date",
            F.col("previous.posting_id").alias("previous_posting_id"),
            "Balance_amt",
            "expected_balance",
            "gap",
        )
    )
