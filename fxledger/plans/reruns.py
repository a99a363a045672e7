"""Dates whose published rows are out of date, and why.

A date's processed rows were computed from the feed rows and the rate
document known when its daily job ran.  Three things make them stale: feed
rows for the date arriving in a later drop file, a rate revision arriving
days later on the topic, and the landed rate document being rewritten long
after the date.  The report lists each (date, reason) with a count, as the
input of a date-range rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators import rates, revisions
from fxledger.sources import feed_csv, messages

COLUMNS = ("date", "reason", "n")


def rerun_candidates(lines: DataFrame, rate_messages: DataFrame, rate_objects: DataFrame) -> DataFrame:
    """(date, reason, n) for 'late_rows', 'late_rate_revision' and 'rewritten_rate_file'."""
    rows = feed_csv.well_formed_rows(feed_csv.parse_feed(lines))
    late_rows = (
        rows.where(F.col("Date") < F.col("drop_date"))
        .groupBy(F.col("Date").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reason", F.lit("late_rows"))
    )
    corrections = revisions.late_rate_corrections(messages.decode_messages(rate_messages)).select(
        "date", F.lit("late_rate_revision").alias("reason"), F.col("n_late").alias("n")
    )
    rewrites = (
        rates.rewritten_documents(rate_objects)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reason", F.lit("rewritten_rate_file"))
    )
    return (
        late_rows.select(*COLUMNS)
        .unionByName(corrections.select(*COLUMNS))
        .unionByName(rewrites.select(*COLUMNS))
    )
