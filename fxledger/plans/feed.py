"""Ingestion of raw CSV drop files and the conversion that starts from them.

The ingest reads every line with the fixed feed schema (no inference), writes
malformed lines with file name, line number and reason to a quarantine, and
writes the typed rows as Parquet partitioned by Date.  A late row is kept under
its own Date.

A *delivery* is all lines of a file that were sent at one time.  Branches send corrected
files again, so only the delivery with the latest ``sent`` counts; a first delivery has none.
Deliveries may arrive in any order and more than once.

Ingests only ever add files to the stores.  Every ingest has an id, and a small
table says which ingest holds the newest delivery of each drop file; it is written last.
Readers return the rows of these ingests.  So a newer delivery replaces exactly that
file's rows, wherever their dates moved, and an ingest that stops half-way changes nothing
that readers see.

Each ingest also notes the dates whose rows it changed.  The processed table is brought up to
date for these dates only, and the note is settled once that is done, so that a stop in
between is made up for by the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.operators import quality
from fxledger.operators.convert import (
    RateLookup,
    checked_rates,
    convert_as_known,
    normalize_to_base,
    with_target_amounts,
)
from fxledger.operators.joins import SizedSide
from fxledger.operators.rates import rate_table
from fxledger.plans import storage
from fxledger.schema import FEED_COLUMNS, FEED_SCHEMA, LEGS, struct_of
from fxledger.sources.feed_csv import parse_feed, well_formed_rows

INGESTED_COLUMNS = ("file_name", "line_no", "drop_date") + FEED_COLUMNS


INGESTED_SCHEMA = struct_of(
    [("file_name", T.StringType()), ("line_no", T.LongType()), ("drop_date", T.DateType())]
    + [(f.name, f.dataType) for f in FEED_SCHEMA]
    + [("ingest", T.StringType())]
)
QUARANTINE_SCHEMA = struct_of(
    [
        ("file_name", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("reason", T.StringType()),
        ("drop_date", T.DateType()),
        ("ingest", T.StringType()),
    ]
)
DELIVERIES_SCHEMA = struct_of(
    [("file_name", T.StringType()), ("sent", T.TimestampNTZType()), ("ingest", T.StringType())]
)
CHANGES_SCHEMA = struct_of([("ingest", T.StringType()), ("Date", T.DateType())])
SETTLED_SCHEMA = struct_of([("ingest", T.StringType())])
PROCESSED_COLUMNS = (
    ("file_name", "line_no", "sent", "Account_ID", "Date", "Withdrawal_amt", "Withdrawal_currency")
    + ("Deposit_amt", "Deposit_currency")
    + tuple(leg.rate for leg in LEGS)
    + tuple(leg.normalized for leg in LEGS)
)
FEED_PROCESSED_SCHEMA = struct_of(
    [("file_name", T.StringType()), ("line_no", T.LongType()), ("sent", T.TimestampNTZType())]
    + [(f.name, f.dataType) for f in FEED_SCHEMA if f.name in PROCESSED_COLUMNS]
    + [(c, T.DoubleType()) for leg in LEGS for c in (leg.rate, leg.normalized)]
)


def newest_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, sent): the latest delivery of every file in ``lines``."""
    sent = F.col("sent") if "sent" in lines.columns else F.lit(None).cast("timestamp_ntz")
    return lines.groupBy("file_name").agg(F.max(sent).alias("sent"))


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The lines of the given deliveries (file_name, sent), at most one for each file."""
    names = SizedSide.of(deliveries.select("file_name", F.col("sent").alias("its_sent"))).side()
    found = lines.join(names, "file_name")
    if "sent" in lines.columns:
        found = found.where(F.col("sent").eqNullSafe(F.col("its_sent")))
    return found.select("file_name", "line_no", "line")


def newest_rows(*deliveries: DataFrame) -> DataFrame:
    """The typed rows of every file's newest delivery, and when it was ``sent``, without a store."""
    columns = ["file_name", "sent", "line_no", "line"]
    never = F.lit(None).cast("timestamp_ntz")
    lines = reduce(
        DataFrame.union, [(d if "sent" in d.columns else d.withColumn("sent", never)).select(*columns) for d in deliveries]
    )
    newest = newest_deliveries(lines).checkpoint()
    rows = well_formed_rows(parse_feed(lines_of(lines, newest)))
    return rows.join(SizedSide.of(newest, materialize=False).side(), "file_name")


def ingest_feed(
    spark: SparkSession, lines: DataFrame, typed_root: str, quarantine_root: str
) -> DataFrame:
    """Parse, quarantine and store whole drop files; returns all current typed rows.

    ``lines`` may have a column ``sent``.  Deliveries that are not newer than what the store
    has are left out; without a time, a later ingest counts as newer.  The parsed lines feed
    several sinks, so they are kept on local disk for the writes instead of being split
    again.  Run one ingest per store at a time.
    """
    storage.ensure_store(spark, _deliveries(typed_root), DELIVERIES_SCHEMA)
    storage.ensure_store(spark, _changes(typed_root), CHANGES_SCHEMA)
    storage.ensure_store(spark, typed_root, INGESTED_SCHEMA, ["Date"])
    storage.ensure_store(spark, quarantine_root, QUARANTINE_SCHEMA, ["drop_date"])
    last = _read_deliveries(spark, typed_root).agg(F.max("ingest")).first()[0]
    # Later ingests sort after earlier ones; one that stopped never shares its id.
    ingest = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:12]}"
    stored = _newest_stored(spark, typed_root).select("file_name", F.col("sent").alias("stored"), F.lit(True).alias("known"))
    newer = F.col("known").isNull() | F.col("stored").isNull() | (F.col("sent") > F.col("stored"))
    deliveries = newest_deliveries(lines).join(stored, "file_name", "left").where(newer).select("file_name", "sent")
    deliveries = deliveries.checkpoint()
    if deliveries.isEmpty():
        return read_ingested(spark, typed_root)
    replaced = read_current(spark, typed_root).join(SizedSide.of(deliveries.select("file_name")).side(), "file_name", "left_semi")
    parsed = parse_feed(lines_of(lines, deliveries)).persist(StorageLevel.DISK_ONLY)
    try:
        malformed = parsed.where(F.col("reason").isNotNull()).withColumn("ingest", F.lit(ingest))
        storage.write_partitions(
            malformed.select(*QUARANTINE_SCHEMA.fieldNames()), quarantine_root, ["drop_date"], "append"
        )
        typed = well_formed_rows(parsed).withColumn("ingest", F.lit(ingest))
        storage.write_partitions(typed, typed_root, ["Date"], "append")
        changed = replaced.select("Date").union(typed.select("Date")).distinct()
        changed.select(F.lit(ingest).alias("ingest"), "Date").write.mode("append").parquet(_changes(typed_root))
        named = deliveries.withColumn("ingest", F.lit(ingest))
        named.write.mode("append").parquet(_deliveries(typed_root))
    finally:
        parsed.unpersist()
    return read_ingested(spark, typed_root)


def read_current(spark: SparkSession, typed_root: str) -> DataFrame:
    """The typed rows of each drop file's newest delivery, with the time it was ``sent``."""
    rows = spark.read.schema(INGESTED_SCHEMA).parquet(typed_root)
    return _current(rows, typed_root).select(*INGESTED_COLUMNS, "sent")


def read_ingested(spark: SparkSession, typed_root: str) -> DataFrame:
    """The typed rows of each drop file's newest delivery."""
    return read_current(spark, typed_root).select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, typed_root: str, quarantine_root: str) -> DataFrame:
    """The malformed lines of each drop file's newest delivery."""
    rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_root)
    return _current(rows, typed_root).drop("ingest", "sent")


def _deliveries(typed_root: str) -> str:
    return f"{typed_root.rstrip('/')}_deliveries"


def _changes(typed_root: str) -> str:
    return f"{typed_root.rstrip('/')}_changes"


def _read_deliveries(spark: SparkSession, typed_root: str) -> DataFrame:
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(_deliveries(typed_root))


def _newest_stored(spark: SparkSession, typed_root: str) -> DataFrame:
    """(file_name, sent, ingest) of the newest delivery of every stored file."""
    newest = F.max(F.struct("sent", "ingest")).alias("newest")
    return _read_deliveries(spark, typed_root).groupBy("file_name").agg(newest).select("file_name", "newest.*")


def _current(rows: DataFrame, typed_root: str) -> DataFrame:
    latest = _newest_stored(rows.sparkSession, typed_root)
    return rows.join(SizedSide.of(latest).side(), ["file_name", "ingest"])


def feed_validation(ingested: DataFrame) -> DataFrame:
    """(file_name, line_no, Date, flag1, flag2, outcome) of every ingested row.

    Null amounts count as 0; a non-zero leg without a currency is flagged.
    """
    flagged = quality.flag_transactions(ingested)
    return flagged.select(
        "file_name",
        "line_no",
        "Date",
        "flag1",
        "flag2",
        quality.outcome().alias("outcome"),
    )


def late_row_dates(ingested: DataFrame) -> DataFrame:
    """(Date, drop_date) pairs of rows delivered after their date, with row and file counts."""
    return (
        ingested.where(F.col("Date") < F.col("drop_date"))
        .groupBy("Date", "drop_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def feed_file_quality(lines: DataFrame) -> DataFrame:
    """Per drop file: how many lines were skipped, malformed, clean, rejected and late."""
    parsed = parse_feed(lines)
    good = (F.col("kind") == "data") & F.col("reason").isNull()
    flagged = quality.flag_transactions(parsed)
    clean = (F.col("flag1") == 0) & (F.col("flag2") == 0)
    return flagged.groupBy("file_name").agg(
        F.first("drop_date").alias("drop_date"),
        F.max(F.when(F.col("line_no") == 1, F.col("indexed"))).alias("indexed"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind").isin("header", "blank", "repeat_header")).alias("n_skipped"),
        F.count_if(F.col("reason").isNotNull()).alias("n_malformed"),
        F.count_if(good & clean).alias("n_clean"),
        F.count_if(good & ~clean).alias("n_rejected"),
        F.count_if(good & (F.col("Date") < F.col("drop_date"))).alias("n_late"),
    )


def feed_validation_passed(ingested: DataFrame) -> DataFrame:
    """Ingested rows whose legs both pass the integrity rule, with filled amounts."""
    flagged = quality.flag_transactions(ingested)
    return flagged.where(quality.outcome() == "clean").drop("flag1", "flag2")


def converted_rows(ingested: DataFrame, rates: DataFrame | RateLookup) -> DataFrame:
    """Clean ingested rows with all their columns, converted at their own Date's rates."""
    return normalize_to_base(feed_validation_passed(ingested), rates)


def feed_normalization(ingested: DataFrame, rates: DataFrame | RateLookup) -> DataFrame:
    """Clean ingested rows converted to the rates' base at their own Date's rates."""
    converted = converted_rows(ingested, rates)
    return converted.select(*[c for c in PROCESSED_COLUMNS if c in converted.columns])


def run_feed_normalization(
    spark: SparkSession, lines: DataFrame, rate_objects: DataFrame, root: str
) -> DataFrame:
    """Ingest drop files and bring the processed rows up to date; returns them read back.

    Only dates whose rows changed are converted and written; dates left without clean rows
    are emptied.  Files sent again (``lines`` with ``sent``) replace their earlier rows.
    """
    typed = f"{root}/typed"
    ingest_feed(spark, lines, typed, f"{root}/quarantine")
    update_processed(spark, rate_objects, typed, f"{root}/processed")
    return read_processed(spark, f"{root}/processed")


def read_processed(spark: SparkSession, processed_root: str) -> DataFrame:
    return spark.read.schema(FEED_PROCESSED_SCHEMA).parquet(processed_root).select(*PROCESSED_COLUMNS)


def update_processed(spark: SparkSession, rate_objects: DataFrame, typed_root: str, processed_root: str) -> list[dt.date]:
    """Convert the dates that ingests changed since the last update; returns these dates."""
    storage.ensure_store(spark, processed_root, FEED_PROCESSED_SCHEMA, ["Date"])
    settled = f"{processed_root.rstrip('/')}_settled"
    dates, ingests = open_changes(spark, typed_root, settled)
    if dates:
        lookup = checked_rates(lambda seen: rate_table(rate_objects, observation=seen))
        rows = feed_normalization(read_current(spark, typed_root).where(F.col("Date").isin(sorted(dates))), lookup)
        storage.replace_dates(rows.select(*FEED_PROCESSED_SCHEMA.fieldNames()), processed_root, FEED_PROCESSED_SCHEMA, dates)
    settle(spark, settled, ingests)
    return sorted(dates)


def open_changes(spark: SparkSession, typed_root: str, settled_root: str) -> tuple[set[dt.date], set[str]]:
    """The dates whose rows changed in ingests that are not settled yet, and these ingests.

    Every table made from the rows has its own ``settled_root``.
    """
    storage.ensure_store(spark, settled_root, SETTLED_SCHEMA)
    notes = spark.read.schema(CHANGES_SCHEMA).parquet(_changes(typed_root))
    settled = spark.read.schema(SETTLED_SCHEMA).parquet(settled_root)
    # One row for each changed day of these ingests.
    found = notes.join(settled, "ingest", "left_anti").collect()
    return {note["Date"] for note in found}, {note["ingest"] for note in found}


def settle(spark: SparkSession, settled_root: str, ingests: set[str]) -> None:
    """Note that the changes of these ingests have been taken over."""
    if ingests:
        done = spark.createDataFrame([(i,) for i in sorted(ingests)], SETTLED_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(settled_root)


def conversion_as_known(rows: DataFrame, versions: DataFrame, target: str = "SGD") -> DataFrame:
    """Clean rows in ``target`` at the rates known when their file arrived, and at today's.

    A file that was never sent again arrived by the midnight that ends its drop date.
    ``versions`` are the rates with the time spans in which they were known.
    """
    clean = feed_validation_passed(rows)
    arrived = F.coalesce("sent", F.date_add("drop_date", 1).cast("timestamp_ntz"))
    names = {leg.normalized: f"known_{leg.name}" for leg in LEGS}
    known = convert_as_known(clean.withColumn("known_at", arrived), versions, "known_at", target).withColumnsRenamed(names)
    current = with_target_amounts(known, versions.where("valid_to is null"), target)
    return current.select(
        "file_name", "line_no", "Account_ID", "Date", "known_at", *names.values(),
        *[F.col(leg.normalized).alias(f"current_{leg.name}") for leg in LEGS],
    )


def processed_changes(
    before: DataFrame, after: DataFrame, rate_objects: DataFrame
) -> DataFrame:
    """Which processed rows a newer set of ingested rows adds or removes.

    Both have ``file_name`` and the ten feed columns.  Rows that are equal in these are
    interchangeable: each set of equal clean rows whose number differs is one row, with
    ``n_before`` and ``n_after``.  Applying the differences to the old processed rows gives
    the new ones.
    """
    lookup = checked_rates(lambda seen: rate_table(rate_objects, observation=seen))
    same = ["file_name", *FEED_COLUMNS]
    both = before.select(*same, F.lit(1).alias("old")).union(after.select(*same, F.lit(0).alias("old")))
    worth = [leg.normalized for leg in LEGS]
    counted = converted_rows(both, lookup).groupBy(*same).agg(
        *[F.first(c).alias(c) for c in worth],
        F.count_if(F.col("old") == 1).alias("n_before"),
        F.count_if(F.col("old") == 0).alias("n_after"),
    )
    return counted.where("n_before <> n_after").select(*same, *worth, "n_before", "n_after")
