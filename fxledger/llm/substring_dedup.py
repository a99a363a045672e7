"""Removing word runs that already occurred earlier in the corpus.

A run of ``window`` words that also starts earlier (in a document with a smaller
id, or earlier in the same one) is a copy, and each of its words is removed.

Hashing every window would send one key for each word of the corpus.  Instead,
shorter *anchors* are hashed, only at positions whose remainder modulo ``PERIOD``
is in ``COVER``.  COVER is a difference cover: each difference of two positions
is a difference of two of its members.  So two equal windows, wherever they lie
in their documents, have an anchor at the same offset, both at cover positions.
Anchors that occur once in the corpus rule out the windows around them.  The
other windows are extended to full length and compared as a whole.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fxledger.llm.exchange import (
    Lookup,
    by_row,
    count_chunks,
    in_chunks,
    parcels,
    texts_of,
    unpacked,
)
from fxledger.llm.words import covered, hash_words, inside, window_hashes

# Every number from 0 to 12 is a difference of two members modulo 13.
PERIOD = 13
COVER = (0, 1, 3, 9)

_IS_COVER = np.isin(np.arange(PERIOD), COVER)

_PARCEL = pa.schema(
    [("chunk", pa.int32()), ("bucket", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())]
)
_ANSWER = pa.schema([("chunk", pa.int32()), ("keys", pa.binary())])
_KEPT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_runs(
    docs: DataFrame, window: int = 20, chunk_bytes: int = 16 << 20
) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored.
    ``kept_text`` holds the kept words joined by one space.  Null and empty texts
    have no words; texts shorter than ``window`` lose none.  Rows that share a
    doc_id, or have none, count as separate documents in any order.  Windows are
    compared by 64-bit hashes.  ``chunk_bytes`` is about the amount of text that
    a task holds at a time; a document is never divided.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    anchor = window - PERIOD + 1
    chunks = count_chunks(docs, chunk_bytes)
    texts = in_chunks(docs, chunks)

    def anchors_of(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors of all documents."""
        offset = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        places = np.flatnonzero(inside(bounds, anchor) & _IS_COVER[offset % PERIOD])
        return places, window_hashes(words, anchor)[places]

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, found = anchors_of(*hash_words(texts_of(table)[1]))
        keys, counts = np.unique(found, return_counts=True)
        return _parcel_rows(key[0].as_py(), parcels(keys, chunks, counts > 1))

    def repeated_anchors(table: pa.Table) -> pa.Table:
        keys = unpacked(table["keys"], np.uint64)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = unpacked(table["values"], np.bool_) | (counts[which] > 1)
        return pa.table([table["chunk"], by_row(keys, table, repeated)], schema=_ANSWER)

    def send_windows(
        key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table
    ) -> pa.Table:
        ids, texts = texts_of(table)
        words, bounds = hash_words(texts)
        places, anchors = anchors_of(words, bounds)
        places = places[Lookup(unpacked(answers["keys"], np.uint64)).has(anchors)]
        # The anchor that two equal windows share has an offset below PERIOD.
        near = covered(places, PERIOD, len(words) + PERIOD)[PERIOD - 1 : PERIOD - 1 + len(words)]
        starts = np.flatnonzero(near & inside(bounds, window))
        # Documents come by ascending id, so the first of equal keys has the smallest.
        keys, first = np.unique(window_hashes(words, window)[starts], return_index=True)
        order = np.array([np.iinfo(np.int64).min if i is None else i for i in ids], np.int64)
        owners = order[np.searchsorted(bounds, starts[first], side="right") - 1]
        return _parcel_rows(key[0].as_py(), parcels(keys, chunks, owners))

    def copied_windows(table: pa.Table) -> pa.Table:
        keys, owners = unpacked(table["keys"], np.uint64), unpacked(table["values"], np.int64)
        distinct, which = np.unique(keys, return_inverse=True)
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, which, owners)
        return pa.table(
            [table["chunk"], by_row(keys, table, first[which] < owners)], schema=_ANSWER
        )

    def remove_copies(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = texts_of(table)
        words, bounds = hash_words(texts)
        starts = np.flatnonzero(inside(bounds, window))
        keys = window_hashes(words, window)[starts]
        distinct, first = np.unique(keys, return_index=True)
        copied = np.ones(len(starts), bool)
        copied[first] = Lookup(unpacked(answers["keys"], np.uint64)).has(distinct)
        keep = ~covered(starts[copied], window, len(words))
        kept = [
            b" ".join(compress(text.split(), keep[a:b].tolist()))
            for text, a, b in zip(texts, bounds[:-1], bounds[1:])
        ]
        ends = np.concatenate([[0], np.cumsum(~keep)])[bounds]
        return pa.table(
            [ids, np.diff(bounds), np.diff(ends), pa.array(kept, pa.binary()).cast(pa.string())],
            schema=_KEPT,
        )

    def ask(sent: DataFrame, answer) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(answer, from_arrow_schema(_ANSWER)).groupBy("chunk")

    by_chunk = texts.groupBy("chunk")
    repeated = ask(by_chunk.applyInArrow(send_anchors, from_arrow_schema(_PARCEL)), repeated_anchors)
    candidates = by_chunk.cogroup(repeated).applyInArrow(send_windows, from_arrow_schema(_PARCEL))
    return by_chunk.cogroup(ask(candidates, copied_windows)).applyInArrow(remove_copies, from_arrow_schema(_KEPT))


def _parcel_rows(chunk: int, rows: list[tuple]) -> pa.Table:
    buckets, keys, values = zip(*rows) if rows else ((), (), ())
    return pa.table([[chunk] * len(rows), buckets, keys, values], schema=_PARCEL)
