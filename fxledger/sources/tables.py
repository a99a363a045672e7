"""Readers of the stored input tables, each with a fixed schema (no inference)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.schema import (
    FEED_LINES_SCHEMA,
    FEED_RESENDS_SCHEMA,
    POSTINGS_SCHEMA,
    RATE_MESSAGES_SCHEMA,
    RATE_OBJECTS_SCHEMA,
    TXN_COLUMNS,
    TXN_SCHEMA,
)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The transaction feed: one row per line of the raw file, unique ``row_id``."""
    return spark.read.schema(TXN_SCHEMA).parquet(path).select(*TXN_COLUMNS)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw CSV drop files stored one text line per row (file_name, line_no, line)."""
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(path)


def read_feed_resends(spark: SparkSession, path: str) -> DataFrame:
    """Drop files that were sent again (file_name, sent, line_no, line)."""
    return spark.read.schema(FEED_RESENDS_SCHEMA).parquet(path)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """The ledger behind the accounts: one row per posting, with the balance after it."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def read_rate_objects(spark: SparkSession, path: str) -> DataFrame:
    """Landed rate objects as a table of (path, body, modified)."""
    return spark.read.schema(RATE_OBJECTS_SCHEMA).parquet(path)


def read_rate_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the rate topic as a table of (key, value, seq, ts)."""
    return spark.read.schema(RATE_MESSAGES_SCHEMA).parquet(path)


def rate_objects_from_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Landed rate objects read straight from a folder of files.

    Gives the same (path, body, modified) shape as :func:`read_rate_objects`,
    with ``path`` relative to ``root`` (prefixed with ``prefix``), so every
    rate reader works on either form.  Files whose names start with ``_`` or
    ``.`` (job markers, temporary files) are not listed by Spark.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Listed paths are full URIs; keep what follows the root folder.
    folder = root.split(":", 1)[-1].rstrip("/") + "/"
    relative = F.regexp_replace(F.col("path"), "^.*?" + re.escape(folder), "")
    return raw.select(
        F.concat(F.lit(prefix), relative).alias("path"),
        F.col("content").cast("string").alias("body"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )
