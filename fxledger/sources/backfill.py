"""Backfill of daily rate documents from a rate service.

One request per day of an inclusive range, for one base currency.  The days
are spread over a bounded number of tasks (the service's concurrency limit),
and each task calls the caller's ``fetch(day, base) -> (status, body)``, a
plain Python function run on executors.  A run stops at the first day whose
answer is not 200: that day and every later day are not landed, exactly as a
day-by-day loop would stop.  Days are requested in ascending blocks, and none is
begun after one with a failure; within a block, each task has consecutive days and
stops at its own first failure.

Spark may run a task again, so ``fetch`` must be safe to repeat (a read-only
request).  The answers are landed once into a staging table and everything
after reads that table, so no day is requested again by a later stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.plans import storage

Fetch = Callable[[dt.date, str], tuple[int, str | None]]

FETCHED_SCHEMA = "date date, base string, status int, body string"
LANDED_SCHEMA = "base string, body string, date date"


def _fetch_batches(fetch: Fetch, base: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for days in batches:
            answers = []
            for day in days["date"]:
                answers.append(fetch(day, base))
                if answers[-1][0] != 200:
                    break
            yield pd.DataFrame(
                {
                    "date": days["date"][: len(answers)],
                    "base": base,
                    "status": [int(a[0]) for a in answers],
                    "body": [a[1] for a in answers],
                }
            )
            if answers and answers[-1][0] != 200:
                return

    return run


def fetch_days(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    base: str,
    fetch: Fetch,
    concurrency: int = 8,
) -> DataFrame:
    """(date, base, status, body) of one request per day of start..end.

    Each of ``concurrency`` tasks has consecutive days and stops at its first failure.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )
    n = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    part = F.floor(F.date_diff("date", F.lit(str(start)).cast("date")) * concurrency / max(n, 1))
    return days.repartitionById(concurrency, part.cast("int")).sortWithinPartitions("date").mapInPandas(_fetch_batches(fetch, base), FETCHED_SCHEMA)


def backfill_rates(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    base: str,
    fetch: Fetch,
    landing_root: str,
    staging_root: str,
    concurrency: int = 8,
    block_days: int = 64,
) -> DataFrame:
    """Fetch and land one body per day, unchanged, partitioned by date.

    At most ``block_days`` days are requested at a time.  A refetch replaces the day's landed body.  Returns the rows landed by this
    run, read back: (date, base, body).
    """
    first, final = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    stop, begin = None, first
    spark.createDataFrame([], FETCHED_SCHEMA).write.mode("overwrite").parquet(staging_root)
    while begin <= final and stop is None:
        until = min(begin + dt.timedelta(days=block_days - 1), final)
        block = f"{staging_root}/block={begin.isoformat()}"
        fetch_days(spark, begin, until, base, fetch, concurrency).write.parquet(block)
        answers = spark.read.schema(FETCHED_SCHEMA).parquet(block)
        stop = answers.where(F.col("status") != 200).agg(F.min("date")).first()[0]
        begin = until + dt.timedelta(days=1)
    fetched = spark.read.schema(FETCHED_SCHEMA).option("recursiveFileLookup", "true").parquet(staging_root)
    last = final if stop is None else stop - dt.timedelta(days=1)
    landed = fetched.where((F.col("status") == 200) & (F.col("date") <= F.lit(last)))
    storage.write_partitions(landed.select("base", "body", "date"), landing_root, ["date"])
    return (
        spark.read.schema(LANDED_SCHEMA)
        .parquet(landing_root)
        .where(F.col("date").between(F.lit(first), F.lit(last)))
        .select("date", "base", "body")
    )


def landed_rate_objects(spark: SparkSession, landing_root: str, folder: str = "exchange_rates") -> DataFrame:
    """The landed bodies as rate objects (path, body, modified), path ``<folder>/<date>.json``.

    Every rate reader then works on the landing as on any store of rate objects.
    """
    landed = spark.read.schema(LANDED_SCHEMA).parquet(landing_root)
    return landed.select(
        F.format_string("%s/%s.json", F.lit(folder), F.date_format("date", "yyyy-MM-dd")).alias("path"),
        F.col("body"),
        F.lit(None).cast("timestamp_ntz").alias("modified"),
    )
