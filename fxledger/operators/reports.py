"""Reports over converted transactions.

All aggregations are partial per task before their shuffle, so a hot month or
a hot account is pre-aggregated where the rows are; sums skip null converted
values and the rows behind them are counted instead of being silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.dates import month_start
from fxledger.operators.convert import legs

# Relative standard deviation of the distinct-account sketch: about 1%, so
# estimates stay well within 5% of the exact count.
ACTIVE_ACCOUNTS_RSD = 0.01


def monthly_leg_total(sgd_rows: DataFrame, normalized: str, total_name: str) -> DataFrame:
    """Per calendar month: sum of a converted leg, row count, unconverted rows."""
    return (
        sgd_rows.groupBy(month_start(F.col("Date")).alias("month"))
        .agg(
            F.sum(normalized).alias(total_name),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(normalized).isNull()).alias("n_unconverted"),
        )
    )


def account_monthly_totals(sgd_rows: DataFrame) -> DataFrame:
    """Per (Account_ID, month): converted totals of both legs and row counts."""
    return sgd_rows.groupBy("Account_ID", month_start(F.col("Date")).alias("month")).agg(
        F.sum("normalized_withdrawal").alias("total_withdrawal"),
        F.sum("normalized_deposit").alias("total_deposit"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(
            F.col("normalized_withdrawal").isNull() | F.col("normalized_deposit").isNull()
        ).alias("n_unconverted"),
    )


def avg_monthly_deposit(monthly: DataFrame) -> DataFrame:
    """Each account's mean monthly deposit over its months with a non-null total."""
    return (
        monthly.where(F.col("Account_ID").isNotNull())
        .groupBy("Account_ID")
        .agg(
            F.avg("total_deposit").alias("avg_monthly_deposit"),
            F.count("total_deposit").alias("n_months"),
        )
    )


def top_accounts(averages: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the highest average monthly deposit, ranked 1..k.

    Ties break on the smaller Account_ID.  Planned as a distributed top-k
    (each task keeps its best k), so only k rows per task are shuffled; the
    numbering then runs over at most k rows.
    """
    order = [F.desc("avg_monthly_deposit"), F.asc("Account_ID")]
    best = averages.where(F.col("avg_monthly_deposit").isNotNull()).orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Account_ID",
        "avg_monthly_deposit",
        "n_months",
    )


def monthly_currency_mix(clean: DataFrame) -> DataFrame:
    """Per (month, leg, currency as written): legs that moved money and their own-currency total."""
    moving = legs(clean, "Date").where(F.col("amount") != 0)
    return moving.groupBy(
        month_start(F.col("Date")).alias("month"), "leg", "currency"
    ).agg(F.count(F.lit(1)).alias("n_legs"), F.sum("amount").alias("total_amount"))


def monthly_active_accounts_approx(clean: DataFrame, rsd: float = ACTIVE_ACCOUNTS_RSD) -> DataFrame:
    """Per month: a HyperLogLog++ estimate of distinct accounts and the exact row count."""
    return (
        clean.where(F.col("Account_ID").isNotNull())
        .groupBy(month_start(F.col("Date")).alias("month"))
        .agg(
            F.approx_count_distinct("Account_ID", rsd).alias("approx_accounts"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def stage_preview(rows: DataFrame, n: int = 20, order_by: str = "row_id") -> DataFrame:
    """The n rows with the smallest ``order_by``: a stable preview, planned as a top-k."""
    return rows.orderBy(order_by).limit(n)
