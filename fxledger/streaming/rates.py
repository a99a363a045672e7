"""Publishing rate documents as messages and landing the newest revision per day.

Publishing turns each valid daily document into one keyed JSON message (key =
date), so a day's revisions stay in order on a partitioned topic.

Landing consumes the topic with Structured Streaming.  Each micro-batch adds its
newest document of every payload date to the landing and never removes anything;
readers take the document with the highest ``seq`` for each date.  Superseded documents go
when the landing is compacted.  So a replayed or
stale message can't replace a newer revision, and a run that stops at any point,
also during a write, loses nothing: the batch is written again after a restart.
No watermark is used: an old date may be corrected at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fxledger.operators.rates import flatten_rates
from fxledger.plans.growing import GrowingStore
from fxledger.schema import RATE_MESSAGES_SCHEMA, struct_of
from fxledger.functions.dates import iso_date
from fxledger.functions.documents import rate_document

LANDED_SCHEMA = struct_of(
    [("date", T.DateType()), ("seq", T.LongType()), ("base", T.StringType()), ("value", T.StringType())]
)


def publish_rate_documents(rates: DataFrame) -> DataFrame:
    """(key, value): one JSON document per date of a rate table, base row included.

    Each date's group holds one row per currency of one document, so it is small.
    """
    per_date = rates.groupBy("date").agg(
        F.first("base").alias("base"),
        F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("rates"),
    )
    day = F.date_format(F.col("date"), "yyyy-MM-dd")
    return per_date.select(
        day.alias("key"),
        F.to_json(F.struct(F.col("base"), day.alias("date"), F.col("rates"))).alias("value"),
    )


def write_messages(messages: DataFrame, folder: str, mode: str = "append") -> None:
    """Write messages to a message folder as JSON lines."""
    messages.write.mode(mode).json(folder)


def read_message_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of (key, value, seq, ts) messages from a Parquet message folder."""
    reader = spark.readStream.schema(RATE_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """A streaming DataFrame of (key, value, seq, ts) messages from a Kafka topic.

    Needs the Spark Kafka connector on the cluster.  Messages are keyed by
    date, so a date's revisions share a partition and its offset orders them;
    the offset serves as ``seq``.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("offset").alias("seq"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
    )


def write_kafka_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) messages to a Kafka topic (needs the Spark Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def latest_revisions(decoded: DataFrame) -> DataFrame:
    """(date, seq, base, value): per payload date, the message with the highest seq."""
    return (
        decoded.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max_by(F.struct("seq", "base", "value"), "seq").alias("m"))
        .select("date", "m.seq", "m.base", "m.value")
    )


def decode_with_value(messages: DataFrame) -> DataFrame:
    """Decoded messages that keep the raw value for landing."""
    doc = rate_document(F.col("value"))
    return (
        messages.select("seq", "value", doc.alias("doc"))
        .where(F.col("doc.rates").isNotNull())
        .select(
            "seq",
            "value",
            F.col("doc.base").alias("base"),
            iso_date(F.col("doc.date_text")).alias("date"),
        )
    )


def landing_store(landing_root: str) -> GrowingStore:
    """The landing as a store that can be compacted between runs of its stream."""
    return GrowingStore(landing_root, LANDED_SCHEMA, key="date", version="seq")


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """(date, seq, base, value): the landed newest document of every date."""
    return latest_revisions(landing_store(landing_root).stored(spark))


def merge_batch(batch: DataFrame, landing_root: str) -> None:
    """Add the newest revisions of one batch of messages to the landing."""
    landing_store(landing_root).append(latest_revisions(decode_with_value(batch)))


def start_landing(
    stream: DataFrame,
    landing_root: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start the landing query; ``available_now`` drains what has arrived and stops.

    ``after_batch`` runs whenever a batch has landed.  The batch counts as done after that, so
    both may run again after a stop.
    """

    def land(batch: DataFrame, _epoch: int) -> None:
        merge_batch(batch, landing_root)
        if after_batch:
            after_batch()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_location)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_rate_table(landed: DataFrame) -> DataFrame:
    """(date, base, currency, rate, seq) of each date's newest document, base row added."""
    docs = landed.select("date", "seq", rate_document(F.col("value")).alias("doc"))
    return flatten_rates(docs, keep=("seq",)).select("date", "base", "currency", "rate", "seq")


def compare_with_files(stream_rates: DataFrame, file_rates: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stream rates missing from, or differing from, the daily rate files."""
    f = file_rates.select("date", "currency", F.col("rate").alias("file_rate"))
    joined = stream_rates.select("date", "currency", F.col("rate").alias("stream_rate")).join(
        f, on=["date", "currency"], how="left"
    )
    status = (
        F.when(F.col("file_rate").isNull(), F.lit("missing_in_files"))
        .when(
            (F.col("file_rate") == 0)
            | (F.abs(F.col("stream_rate") - F.col("file_rate")) > tolerance * F.abs(F.col("file_rate"))),
            F.lit("different"),
        )
    )
    return joined.select(
        "date", "currency", "stream_rate", "file_rate", status.alias("status")
    ).where(F.col("status").isNotNull())


__all__ = [
    "compare_with_files",
    "decode_with_value",
    "latest_revisions",
    "publish_rate_documents",
    "read_landing",
    "read_kafka_message_stream",
    "read_message_stream",
    "start_landing",
    "stream_rate_table",
    "write_kafka_messages",
    "write_messages",
]
