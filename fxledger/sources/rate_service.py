"""A rate service as a Spark data source that asks for each day until it answers.

Reading the source once asks for every open day once, as a batch or as a micro-batch of a
stream.  So a day that keeps failing never holds up others, and is asked again next time.  A
day is open until an answer has status 200.  What was answered is read from the *progress*
folder, where every request's answer is landed:

>>> spark.dataSource.register(rate_service(fetch))
>>> answers = spark.read.format("rate_service").options(start=..., end=..., progress=...).load()

:func:`catch_up` and :func:`start_catch_up` do this and land the answers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from fxledger.plans import storage
from fxledger.schema import SERVICE_ANSWERS_SCHEMA

# Asks for a day's rates in a base currency, with the number of the request for that day.
# Returns (status, body), both null without an answer, or None if the day will never be answered.
Fetch = Callable[[dt.date, str, int], tuple[int | None, str | None] | None]

NAME = "rate_service"


@dataclass
class Requests(InputPartition):
    """(day, number of the request) pairs that one task asks for in turn."""

    days: list[tuple[str, int]]


class _Service:
    """What both readers share: the open days, and asking for them."""

    fetch: Fetch

    def __init__(self, options: dict[str, str]):
        self.start, self.end = (dt.date.fromisoformat(options[key]) for key in ("start", "end"))
        self.base = options.get("base", "USD")
        self.progress = options["progress"]
        self.tasks = int(options.get("concurrency", "8"))

    def open_days(self) -> list[tuple[str, int]]:
        """Days without an answer, each with the number of its next request."""
        system, path = fs.FileSystem.from_uri(self.progress)
        asked: dict[dt.date, int] = {}
        closed = set()
        if system.get_file_info(path).type == fs.FileType.Directory:
            landed = dataset.dataset(path, format="parquet", filesystem=system, partitioning="hive")
            # A store without answers has no columns either.
            rows = landed.to_table(columns=["date", "request", "closed"]).to_pylist() if landed.files else []
            for row in rows:
                day, request, done = dt.date.fromisoformat(str(row["date"])), row["request"], row["closed"]
                asked[day] = max(asked.get(day, 0), request)
                if done:
                    closed.add(day)
        days = (self.start + dt.timedelta(days=n) for n in range((self.end - self.start).days + 1))
        return [(day.isoformat(), asked.get(day, 0) + 1) for day in days if day not in closed]

    def divided(self, days: list[tuple[str, int]]) -> list[Requests]:
        return [Requests(days[n :: self.tasks]) for n in range(min(self.tasks, len(days)))]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for day, request in partition.days:
            date = dt.date.fromisoformat(day)
            answer = type(self).fetch(date, self.base, request)
            if answer is None:
                # Nothing was asked: the request before stays the last one.
                yield request - 1, None, None, True, False, date
            else:
                status, body = answer
                yield request, status, body if status == 200 else None, status == 200, True, date


def rate_service(fetch: Fetch) -> type[DataSource]:
    """The data source ``rate_service`` that asks with ``fetch``, for ``spark.dataSource.register``.

    Options: ``start`` and ``end`` (inclusive dates), ``progress`` (folder of landed answers),
    ``base`` (USD) and ``concurrency`` (tasks that ask at the same time, 8).  After a stop a
    request may be made again, so ``fetch`` must be safe to repeat.
    """

    class BatchReader(_Service, DataSourceReader):
        def partitions(self) -> list[Requests]:
            return self.divided(self.open_days())

    class StreamReader(_Service, DataSourceStreamReader):
        # An offset lists the requests of its batch, so a batch that is run again asks the same.
        def initialOffset(self) -> dict:
            return {"requests": ""}

        def latestOffset(self) -> dict:
            return {"requests": ",".join(f"{day}:{request}" for day, request in self.open_days())}

        def partitions(self, start: dict, end: dict) -> list[Requests]:
            pairs = [pair.split(":") for pair in end["requests"].split(",") if pair]
            return self.divided([(day, int(request)) for day, request in pairs])

    BatchReader.fetch = StreamReader.fetch = staticmethod(fetch)

    class RateService(DataSource):
        @classmethod
        def name(cls) -> str:
            return NAME

        def schema(self) -> str:
            return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SERVICE_ANSWERS_SCHEMA)

        def reader(self, schema) -> DataSourceReader:
            return BatchReader(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader(self.options)

    return RateService


def _options(start: dt.date, end: dt.date, base: str, progress: str, concurrency: int) -> dict[str, str]:
    return {
        "start": str(start), "end": str(end), "base": base, "progress": progress, "concurrency": str(concurrency)
    }


def land(answers: DataFrame, progress: str) -> None:
    """Add answers to the progress folder, each body unchanged under its date."""
    answers.select(*SERVICE_ANSWERS_SCHEMA.fieldNames()).write.partitionBy("date").mode("append").parquet(progress)


def catch_up(
    spark: SparkSession, start: dt.date, end: dt.date, fetch: Fetch, progress: str, base: str = "USD",
    rounds: int = 1, concurrency: int = 8,
) -> int:
    """Ask for every open day, at most ``rounds`` times each, and land the answers.

    Returns the number of days that are still open.
    """
    spark.dataSource.register(rate_service(fetch))
    options = _options(start, end, base, progress, concurrency)
    closed = F.count_distinct(F.when(F.col("closed"), F.col("date")))
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    left = (end - start).days + 1
    for _ in range(rounds):
        land(spark.read.format(NAME).options(**options).load(), progress)
        left = (end - start).days + 1 - _answers(spark, progress).where(in_range).agg(closed).first()[0]
        if not left:
            break
    return left


def start_catch_up(
    spark: SparkSession, start: dt.date, end: dt.date, fetch: Fetch, progress: str, checkpoint: str,
    base: str = "USD", processing_time: str | None = None, concurrency: int = 8,
) -> StreamingQuery:
    """Follow the service as a stream: each batch asks for every open day once and lands the answers.

    Without ``processing_time`` one batch is run.  A restart goes on with the days still open.
    """
    spark.dataSource.register(rate_service(fetch))
    stream = spark.readStream.format(NAME).options(**_options(start, end, base, progress, concurrency)).load()
    writer = stream.writeStream.foreachBatch(lambda batch, _: land(batch, progress)).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def _answers(spark: SparkSession, progress: str) -> DataFrame:
    storage.ensure_store(spark, progress, SERVICE_ANSWERS_SCHEMA, ["date"])
    return spark.read.schema(SERVICE_ANSWERS_SCHEMA).parquet(progress)


def service_days(spark: SparkSession, start: dt.date, end: dt.date, progress: str) -> DataFrame:
    """(date, status, n_requests, body) of every day, from the last answer that was landed."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    # A request that was made again after a stop has the same number.
    asked = _answers(spark, progress).where("asked").groupBy("date").agg(
        F.max_by(F.struct("status", "request", "body"), "request").alias("last")
    )
    return days.join(asked, "date", "left").select(
        "date",
        F.col("last.status").cast("long").alias("status"),
        F.coalesce("last.request", F.lit(0)).alias("n_requests"),
        F.col("last.body").alias("body"),
    )
