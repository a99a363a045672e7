"""Decoding of the rate topic: one JSON rate document per message.

Messages carry (key, value, seq, ts).  ``seq`` is the producer's sequence
number (a higher number is a newer revision); a message delivered twice has
the same seq.  The payload date is used, never the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.dates import iso_date
from fxledger.functions.documents import rate_document, with_base_entry


def decode_messages(messages: DataFrame) -> DataFrame:
    """(seq, key, date, base, rates, ts) of every message holding a rate document.

    Values that are not a JSON object with a ``rates`` object are left out;
    repeated deliveries stay repeated; ``rates`` keeps only numeric entries and
    gets no base entry.
    """
    doc = rate_document(F.col("value"))
    parsed = messages.select("seq", "key", "value", "ts", doc.alias("doc"))
    return parsed.where(F.col("doc.rates").isNotNull()).select(
        "seq",
        "key",
        iso_date(F.col("doc.date_text")).alias("date"),
        F.col("doc.base").alias("base"),
        F.col("doc.rates").alias("rates"),
        "ts",
    )


def flatten_revisions(decoded: DataFrame) -> DataFrame:
    """One row per distinct revision (seq) and rates entry, base entry added.

    Repeated deliveries of a seq count once, timed by the earliest delivery.
    Each seq group holds only copies of one message, so the group is small.
    """
    per_seq = (
        decoded.where(F.col("date").isNotNull())
        .groupBy("seq")
        .agg(
            F.min("ts").alias("ts"),
            F.any_value(F.struct("date", "base", "rates")).alias("m"),
        )
    )
    return per_seq.select(
        "seq",
        F.col("m.date").alias("date"),
        F.col("m.base").alias("base"),
        F.explode(with_base_entry(F.col("m.rates"), F.col("m.base"))).alias("currency", "rate"),
        "ts",
    )
