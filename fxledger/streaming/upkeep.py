"""Converted rows and totals that follow the rate topic.

Both are stores by Date.  A note for each date says which revision (``seq``) of its rate
document was used.  After new messages, the dates whose landed document is newer than noted
are converted again, and only then noted.  So a stop at any point leaves at most dates that
the next run converts once more, with the same result, and all other dates keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxledger.functions.dates import month_start
from fxledger.operators.convert import with_target_amounts
from fxledger.plans import feed, storage
from fxledger.schema import LEGS, struct_of
from fxledger.streaming.rates import read_landing, start_landing, stream_rate_table

NOTES_SCHEMA = struct_of([("Date", T.DateType()), ("seq", T.LongType())])
CONVERTED_SCHEMA = struct_of(
    [("row_id", T.LongType()), ("Account_ID", T.LongType()), ("Date", T.DateType())]
    + [(c, t) for leg in LEGS for c, t in ((leg.amount, T.DoubleType()), (leg.currency, T.StringType()))]
    + [(leg.normalized, T.DoubleType()) for leg in LEGS]
    + [("rate_seq", T.LongType())]
)
# A date's share of each account's monthly totals.
SHARES_SCHEMA = struct_of(
    [("Account_ID", T.LongType()), ("Date", T.DateType())]
    + [(f"total_{leg.name}", T.DoubleType()) for leg in LEGS]
    + [("n_rows", T.LongType()), ("n_unconverted", T.LongType())]
)


def _open_dates(landed: DataFrame, notes_root: str, dates: DataFrame | None = None) -> dict[dt.date, int | None]:
    """Dates with a newer document than noted, and those of ``dates`` without a note, with their seq.

    One row for each date at most.
    """
    spark = landed.sparkSession
    storage.ensure_store(spark, notes_root, NOTES_SCHEMA)
    noted = spark.read.schema(NOTES_SCHEMA).parquet(notes_root).groupBy("Date").agg(
        F.max("seq").alias("noted"), F.lit(True).alias("known")
    )
    documents = landed.select(F.col("date").alias("Date"), "seq")
    if dates is not None:
        documents = documents.join(dates.select("Date").where("Date is not null").distinct(), "Date", "full")
    newer = F.col("known").isNull() | (F.col("seq") > F.coalesce("noted", F.lit(-1)))
    return {row["Date"]: row["seq"] for row in documents.join(noted, "Date", "left").where(newer).collect()}


def _note(spark: SparkSession, notes_root: str, dates: dict[dt.date, int | None]) -> None:
    spark.createDataFrame(list(dates.items()), NOTES_SCHEMA).coalesce(1).write.mode("append").parquet(notes_root)


def update_converted(
    clean: DataFrame, landing_root: str, converted_root: str, target: str = "SGD", all_dates: bool = False
) -> list[dt.date]:
    """Convert the clean rows of dates whose rate document changed; returns these dates.

    With ``all_dates``, dates that were never converted are, too, also those without a document.
    """
    spark = clean.sparkSession
    storage.ensure_store(spark, converted_root, CONVERTED_SCHEMA, ["Date"])
    landed = read_landing(spark, landing_root)
    dates = _open_dates(landed, f"{converted_root}_notes", clean if all_dates else None)
    if dates:
        used = spark.createDataFrame(list(dates.items()), "Date date, rate_seq long")
        documents = landed.where(F.col("date").isin(list(dates)))
        rows = with_target_amounts(clean.where(F.col("Date").isin(list(dates))), stream_rate_table(documents), target)
        rows = rows.join(F.broadcast(used), "Date").select(*CONVERTED_SCHEMA.fieldNames())
        storage.replace_dates(rows, converted_root, CONVERTED_SCHEMA, dates)
        _note(spark, f"{converted_root}_notes", dates)
    return sorted(dates)


def read_converted(spark: SparkSession, converted_root: str) -> DataFrame:
    return storage.read_partitioned(spark, converted_root, CONVERTED_SCHEMA)


def start_conversion(
    stream: DataFrame, clean: DataFrame, root: str, target: str = "SGD", processing_time: str | None = None
) -> StreamingQuery:
    """Land the messages of ``stream`` and keep ``clean`` converted at the newest rates.

    Start it again after a stop: it goes on from its checkpoint.  The first batch after a start
    also converts what a stop left open and dates that ``clean`` has for the first time.
    """
    landing, converted = f"{root}/landing", f"{root}/converted"
    started = []

    def convert() -> None:
        update_converted(clean, landing, converted, target, all_dates=not started)
        started.append(True)

    return start_landing(stream, landing, f"{root}/checkpoint", processing_time=processing_time, after_batch=convert)


def update_shares(
    spark: SparkSession, typed_root: str, landing_root: str, shares_root: str, target: str = "SGD"
) -> list[dt.date]:
    """Add up again the dates whose drop-file rows or rates changed; returns these dates."""
    storage.ensure_store(spark, shares_root, SHARES_SCHEMA, ["Date"])
    landed = read_landing(spark, landing_root)
    rates = _open_dates(landed, f"{shares_root}_notes")
    changed, ingests = feed.open_changes(spark, typed_root, f"{shares_root}_settled")
    dates = sorted(rates.keys() | changed)
    if dates:
        rows = feed.feed_validation_passed(feed.read_current(spark, typed_root).where(F.col("Date").isin(dates)))
        converted = with_target_amounts(rows, stream_rate_table(landed.where(F.col("date").isin(dates))), target)
        missing = F.col(LEGS[0].normalized).isNull() | F.col(LEGS[1].normalized).isNull()
        shares = converted.groupBy("Account_ID", "Date").agg(
            *[F.sum(leg.normalized).alias(f"total_{leg.name}") for leg in LEGS],
            F.count("*").alias("n_rows"),
            F.count_if(missing).alias("n_unconverted"),
        )
        storage.replace_dates(shares, shares_root, SHARES_SCHEMA, dates)
    if rates:
        _note(spark, f"{shares_root}_notes", rates)
    feed.settle(spark, f"{shares_root}_settled", ingests)
    return dates


def monthly_totals(spark: SparkSession, shares_root: str) -> DataFrame:
    """Per account and month: the totals of both legs and row counts, from the stored shares."""
    sums = [f.name for f in SHARES_SCHEMA if f.name not in ("Account_ID", "Date")]
    shares = storage.read_partitioned(spark, shares_root, SHARES_SCHEMA)
    return shares.groupBy("Account_ID", month_start(F.col("Date")).alias("month")).agg(
        *[F.sum(c).alias(c) for c in sums]
    )
