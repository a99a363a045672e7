"""History and audits of rate revisions delivered on the topic.

A date's document may be revised during the day and corrected weeks later.
Transactions of a corrected date keep the old rates until the date is rerun,
so these reports say which dates to rerun and how much the rates moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.documents import with_base_entry

# A revision is late when it arrives this many days or more after its rate date.
LATE_AFTER_DAYS = 2


def distinct_revisions(decoded: DataFrame) -> DataFrame:
    """(seq, date, ts): one row per dated revision, timed by its earliest delivery."""
    return (
        decoded.where(F.col("date").isNotNull())
        .groupBy("seq")
        .agg(F.any_value("date").alias("date"), F.min("ts").alias("ts"))
    )


def late_rate_corrections(decoded: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Dates with at least one revision arriving ``late_after_days`` or more after the date.

    Columns: date, n_revisions, n_late, first_late_ts, newest_seq, newest_is_late.
    """
    revisions = distinct_revisions(decoded)
    late = F.col("ts") >= F.date_add(F.col("date"), late_after_days).cast("timestamp_ntz")
    per_date = revisions.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(late).alias("n_late"),
        F.min(F.when(late, F.col("ts"))).alias("first_late_ts"),
        F.max("seq").alias("newest_seq"),
        F.max_by(late, F.col("seq")).alias("newest_is_late"),
    )
    return per_date.where(F.col("n_late") > 0)


def rate_revision_drift(revision_rates: DataFrame) -> DataFrame:
    """Per (date, currency) revised at least twice: first and newest rate and the change.

    ``revision_rates`` holds one row per revision and currency (seq, date,
    currency, rate).  rel_change is (newest - first) / first, null when the
    first rate is 0.
    """
    per_currency = revision_rates.groupBy("date", "currency").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.min_by("rate", "seq").alias("first_rate"),
        F.max_by("rate", "seq").alias("newest_rate"),
    )
    return per_currency.where(F.col("n_revisions") >= 2).withColumn(
        "rel_change",
        F.try_divide(F.col("newest_rate") - F.col("first_rate"), F.col("first_rate")),
    )


def effective_documents(decoded: DataFrame) -> DataFrame:
    """(date, position, ts, until, seq, base, rates): the documents that were the newest known of their date.

    A document takes effect when it arrives, unless one with a higher ``seq`` is there by
    then; ``until`` is when the next one takes effect.  A date has few revisions, so its
    windows are small.
    """
    per_seq = (
        decoded.where(F.col("date").isNotNull())
        .groupBy("seq")
        .agg(F.min("ts").alias("ts"), F.any_value(F.struct("date", "base", "rates")).alias("m"))
        .select("seq", "ts", "m.*")
    )
    arrival = Window.partitionBy("date").orderBy("ts")
    so_far = arrival.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_seq.withColumn("highest", F.max("seq").over(so_far))
        .where("seq = highest")
        .select(
            "date",
            F.row_number().over(arrival).alias("position"),
            "ts",
            F.lead("ts").over(arrival).alias("until"),
            "seq",
            "base",
            "rates",
        )
    )


def rate_versions(decoded: DataFrame) -> DataFrame:
    """(date, currency, valid_from, valid_to, rate, first_seq): each rate with the time it was known.

    Documents in a row that quote a currency at an equal rate are one version.  A currency
    that a document drops ends there.  ``valid_to`` is null for the rates known now.
    """
    quotes = effective_documents(decoded).select(
        "date", "position", "ts", "until", "seq", F.explode(with_base_entry(F.col("rates"), F.col("base"))).alias("currency", "rate")
    )
    in_turn = Window.partitionBy("date", "currency").orderBy("position")
    goes_on = (F.lag("position").over(in_turn) == F.col("position") - 1) & (F.lag("rate").over(in_turn) == F.col("rate"))
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    return (
        quotes.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(in_turn))
        .groupBy("date", "currency", "run")
        .agg(
            F.min("ts").alias("valid_from"),
            F.max_by("until", "position").alias("valid_to"),
            F.any_value("rate").alias("rate"),
            F.min("seq").alias("first_seq"),
        )
        .drop("run")
    )
