"""Validation of transactions: amount fill, integrity flags, clean/rejected
split and data-quality profiles.

The integrity rule: a leg with a non-zero amount must name a currency.  Null
and NaN amounts count as zero, so they never raise a flag; the test is
non-zero, not non-null.  A currency that is present but unknown or oddly
written raises no flag.  One bad leg rejects the whole row, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.missing import is_missing_text, null_if_missing
from fxledger.operators.joins import SizedSide
from fxledger.schema import (
    AMOUNT_COLUMNS,
    CURRENCY_COLUMNS,
    LEGS,
    TXN_COLUMNS,
    TXN_SCHEMA,
)


def _zero_if_missing(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def run_date_filter(txns: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Transactions of one run date, unchanged; other and null dates are left out."""
    return txns.where(F.col("Date") == F.lit(run_date).cast("date"))


def fill_amounts(txns: DataFrame) -> DataFrame:
    """Null/NaN amounts become 0.0; missing-value texts in currencies become null."""
    return txns.withColumns(
        {c: _zero_if_missing(F.col(c)) for c in AMOUNT_COLUMNS}
        | {c: null_if_missing(F.col(c)) for c in CURRENCY_COLUMNS}
    )


def with_integrity_flags(filled: DataFrame) -> DataFrame:
    """Add flag1 (withdrawal leg) and flag2 (deposit leg) to filled rows."""
    return filled.withColumns(
        {
            leg.flag: F.when(
                (F.col(leg.amount) != 0) & F.col(leg.currency).isNull(), F.lit(1)
            ).otherwise(F.lit(0))
            for leg in LEGS
        }
    )


def flag_transactions(txns: DataFrame) -> DataFrame:
    """Filled rows with both flags."""
    return with_integrity_flags(fill_amounts(txns))


def _is_clean() -> Column:
    return (F.col("flag1") == 0) & (F.col("flag2") == 0)


def clean_rows(txns: DataFrame) -> DataFrame:
    """Dated rows whose legs both pass, with filled values and no flags."""
    flagged = flag_transactions(txns)
    return flagged.where(F.col("Date").isNotNull() & _is_clean()).select(*TXN_COLUMNS)


def rejected_rows(txns: DataFrame) -> DataFrame:
    """Dated rows with at least one flagged leg, with filled values and both flags."""
    flagged = flag_transactions(txns)
    return flagged.where(F.col("Date").isNotNull() & ~_is_clean()).select(
        *TXN_COLUMNS, "flag1", "flag2"
    )


def outcome() -> Column:
    """'clean' when neither flag is set, else 'rejected' (needs flag1 and flag2)."""
    return F.when(_is_clean(), F.lit("clean")).otherwise(F.lit("rejected"))


def validation_outcomes(txns: DataFrame) -> DataFrame:
    """(row_id, flag1, flag2, outcome) of every row."""
    flagged = flag_transactions(txns)
    return flagged.select("row_id", "flag1", "flag2", outcome().alias("outcome"))


def null_profile(txns: DataFrame) -> DataFrame:
    """Missing values per column before and after the amount fill, in one pass.

    Missing means null, NaN for doubles, or a missing-value text for strings.
    """
    filled = fill_amounts(txns)
    types = {f.name: f.dataType.simpleString() for f in TXN_SCHEMA}

    def missing(c: Column, name: str) -> Column:
        if types[name] == "string":
            return is_missing_text(c)
        if types[name] == "double":
            return c.isNull() | F.isnan(c)
        return c.isNull()

    aggs = []
    for i, name in enumerate(TXN_COLUMNS):
        before = missing(F.col(name), name)
        after = missing(filled_column(name), name)
        aggs.append(F.count_if(before).alias(f"b{i}"))
        aggs.append(F.count_if(after).alias(f"a{i}"))
    counts = txns.agg(*aggs)
    stack_args = ", ".join(f"'{n}', b{i}, a{i}" for i, n in enumerate(TXN_COLUMNS))
    return counts.selectExpr(
        f"stack({len(TXN_COLUMNS)}, {stack_args}) AS (column_name, nulls_before, nulls_after)"
    )


def filled_column(name: str) -> Column:
    """The value of one column after :func:`fill_amounts`."""
    if name in AMOUNT_COLUMNS:
        return _zero_if_missing(F.col(name))
    if name in CURRENCY_COLUMNS:
        return null_if_missing(F.col(name))
    return F.col(name)


def daily_quality_summary(txns: DataFrame) -> DataFrame:
    """Per transaction date (null included), how validation splits the rows."""
    f1 = F.col("flag1") == 1
    f2 = F.col("flag2") == 1
    return (
        flag_transactions(txns)
        .groupBy("Date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~f1 & ~f2).alias("n_clean"),
            F.count_if(f1 & ~f2).alias("n_withdrawal_only"),
            F.count_if(~f1 & f2).alias("n_deposit_only"),
            F.count_if(f1 & f2).alias("n_both"),
        )
        .withColumn(
            "reject_share", (F.col("n_rows") - F.col("n_clean")) / F.col("n_rows")
        )
    )


def repeated_transaction_groups(txns: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column but row_id.

    Raw values are compared: nulls equal nulls, NaN equals NaN, text must match
    exactly.  The aggregation is partial per task, so a group of copies holding
    a large share of the feed is pre-aggregated before the shuffle.  Details may run
    to thousands of characters, so hashes stand for them there.  Rows whose hashes
    repeat are then compared by their text too, and where different texts have equal
    hashes, the text itself tells the groups apart.  Nothing is removed from any table.
    """
    keys = [c for c in TXN_COLUMNS if c not in ("row_id", "Transaction_details")]
    details = F.col("Transaction_details")
    hashes = _text_hashes(details)
    rows = txns.withColumns(hashes).withColumn("row_hash", F.xxhash64(*keys, *hashes))
    repeated = rows.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_hash")
    rows = rows.join(SizedSide.of(repeated).side(), "row_hash", "left_semi")
    # In a struct, a null text differs from others.
    differ = F.min(F.struct(details)) != F.max(F.struct(details))
    clashes = rows.groupBy(*hashes).agg(differ.alias("clash")).where("clash")
    return (
        rows.join(SizedSide.of(clashes).side(), list(hashes), "left")
        .withColumn("clashing_text", F.when(F.col("clash"), details))
        .groupBy(*keys, *hashes, "clashing_text")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_rows") >= 2)
        .select("first_row_id", "last_row_id", "n_rows", "Account_ID", "Date")
    )


def _text_hashes(text: Column) -> dict[str, Column]:
    return {"details_1": F.xxhash64(text), "details_2": F.xxhash64(F.lit(1), text)}
