"""Exchanging packed arrays between groups of documents and ranges of keys.

Some operators ask a corpus-wide question about many small items of every text
(word windows, byte contexts): how often does this one occur, or which document
has it first?  One row for each item would make the shuffle far larger than the
texts.  Here a *chunk* of documents sends each *bucket* of keys one row with a
packed array of distinct keys, the bucket answers with one packed row for each
chunk, and the answers meet the texts of their chunk.  However often a key
occurs, a chunk sends it once, so hot keys cost no more than rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.words import mixed


def count_chunks(docs: DataFrame, chunk_bytes: int) -> int:
    """How many chunks of about ``chunk_bytes`` the texts fill, one at least."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, -(-total // chunk_bytes))


def in_chunks(docs: DataFrame, chunks: int) -> DataFrame:
    """(chunk, doc_id, text as bytes), the chunk chosen by a hash of doc_id."""
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )


def texts_of(table: pa.Table) -> tuple[list[int | None], list[bytes]]:
    """Ids and bytes of the documents, by ascending id; null texts are empty."""
    table = table.sort_by("doc_id")
    return table["doc_id"].to_pylist(), [text or b"" for text in table["text"].to_pylist()]


def in_blocks(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes."""
    block, filled = [], 0
    for text in texts:
        block.append(text)
        filled += len(text)
        if filled >= size:
            yield block
            block, filled = [], 0
    if block:
        yield block


def parcels(keys: np.ndarray, buckets: int, values: np.ndarray | None = None) -> list[tuple]:
    """(bucket, keys, values) as packed arrays, for every bucket that gets a key.

    Keys keep their order within a bucket.
    """
    bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    keys, values = keys[order], None if values is None else values[order]
    rows = []
    for i in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[i], bounds[i + 1])
        rows.append((int(i), keys[part].tobytes(), b"" if values is None else values[part].tobytes()))
    return rows


def unpacked(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The packed arrays of all rows, one after another."""
    parts = [np.frombuffer(x.as_py(), dtype) for x in column]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def by_row(values: np.ndarray, table: pa.Table, mask: np.ndarray | None = None) -> list[bytes]:
    """Divide ``values``, one for each unpacked key of ``table``, into its rows again.

    With ``mask``, only the values it marks are kept.
    """
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["keys"]])[:-1]
    parts = np.split(values, ends)
    if mask is not None:
        parts = [part[m] for part, m in zip(parts, np.split(mask, ends))]
    return [part.tobytes() for part in parts]


class Lookup:
    """Finds the places of many keys in an array of distinct keys."""

    def __init__(self, keys: np.ndarray):
        spread = mixed(keys)
        self.order = np.argsort(spread)
        # One key more, found by none, ends the last search.
        self.spread = np.append(spread[self.order], np.uint64(2**64 - 1))
        bits = max(8, len(keys).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        slots = np.arange(1 << bits, dtype=np.uint64)
        self.first = np.searchsorted(spread[self.order] >> self.shift, slots).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        spread = mixed(keys)
        at = self.first[spread >> self.shift]
        todo = np.flatnonzero(self.spread[at] < spread)
        while len(todo):
            at[todo] += 1
            todo = todo[self.spread[at[todo]] < spread[todo]]
        found = self.spread[at] == spread
        found &= at < len(self.order)
        return np.where(found, self.order[np.minimum(at, len(self.order) - 1)], -1) if len(self.order) else np.full(len(keys), -1)

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.find(keys) >= 0
