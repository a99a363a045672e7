"""Text quality by logistic regression over hashed word n-grams.

Words and pairs of words are hashed into ``2 ** BITS`` features.  The weights are
learned online by the follow-the-regularised-leader update, which keeps rates for
each feature and leaves weights of rare ones at zero.  The labelled rows are dealt
into ``SHARDS`` parts that learn side by side, and their weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.exchange import in_blocks
from fxledger.llm.words import hash_words, inside, window_hashes

BITS = 18
SHARDS = 8
EPOCHS = 3
# Learning rate, its offset, and the penalties on absolute and squared weights.
_ALPHA, _BETA, _L1, _L2 = 0.3, 1.0, 0.05, 0.01
# The feature that every text has.
_BIAS = 0
# The hash of all pairs of equal words, and a factor that sets shapes apart from words.
_EQUAL, _SHAPE = np.uint64(0xA5A5A5A5A5A5A5A5), np.uint64(0x9E3779B97F4A7C15)


# Letters by case, and digits, as one character each; all other bytes stay.
_SHAPES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts in order, and the bounds of each text's features.

    Besides words and pairs, words count by shape, in which a run of like
    characters is one (``Aa,``), so that unseen words tell something too.  A pair of
    equal words has the same feature whatever the word.
    """
    words, bounds = hash_words(texts)
    shapes = np.frombuffer(b"\n".join(texts).translate(_SHAPES), np.uint8)
    changes = np.concatenate([[True], shapes[1:] != shapes[:-1]])[: len(shapes)]
    shapes, _ = hash_words([shapes[changes].tobytes()])
    starts = np.flatnonzero(inside(bounds, 2))
    pairs = np.where(words[starts] == words[starts + 1], _EQUAL, window_hashes(words, 2)[starts])
    sizes = np.diff(bounds)
    of = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(np.concatenate([of, of, of[starts]]), kind="stable")
    features = np.concatenate([words, shapes * _SHAPE, pairs])[order] >> np.uint64(64 - BITS)
    return features.astype(np.int64), np.concatenate([[0], np.cumsum(2 * sizes + np.maximum(sizes - 1, 0))])


def learn_quality(labelled: DataFrame) -> np.ndarray:
    """Weights learned from rows of ``text`` and ``label`` (0 or 1).

    All rows are used, so pass a bounded sample of a large table.  A part's
    features are held in one task.  Rows without a label are ignored; without any
    row, all weights are zero and every score is one half.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in in_blocks([text or b"" for text in batch["text"].to_pylist()]):
                features, bounds = _features(block)
                for begin, end in zip(bounds[:-1], bounds[1:]):
                    found, counts = np.unique(features[begin:end], return_counts=True)
                    values = counts / np.sqrt(max(1, end - begin))
                    rows.append((found.astype(np.int32).tobytes(), values.astype(np.float32).tobytes()))
            features, values = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["row"], batch["label"], pa.array(features, pa.binary()), pa.array(values, pa.binary())],
                ["shard", "row", "label", "features", "values"],
            )

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row", "features"])
        examples = [
            (np.append(np.frombuffer(f, np.int32), _BIAS), np.append(np.frombuffer(v, np.float32), 1.0), y)
            for f, v, y in zip(rows["features"], rows["values"], rows["label"])
        ]
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        for _ in range(EPOCHS):
            for at, x, y in examples:
                weights = _weights(z[at], n[at])
                gradient = (_probability(weights @ x) - y) * x
                grown = n[at] + gradient**2
                z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / _ALPHA * weights
                n[at] = grown
        return pd.DataFrame({"weights": [_weights(z, n).tobytes()]})

    rows = labelled.where("label is not null").select(
        F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"),
        F.xxhash64("text", F.lit(1)).alias("row"),
        F.col("label").cast("double"),
        F.col("text").cast("binary").alias("text"),
    )
    shards = (
        rows.mapInArrow(hashed, "shard long, row long, label double, features binary, values binary")
        .groupBy("shard")
        .applyInPandas(train, "weights binary")
        .collect()
    )
    total = sum((np.frombuffer(row.weights) for row in shards), np.zeros(1 << BITS))
    return total / max(1, len(shards))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row per document: doc_id, score (0 to 1; higher is better).

    A null text counts as an empty one, whose score is that of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for block in in_blocks([text or b"" for text in batch["text"].to_pylist()]):
                features, bounds = _features(block)
                sums = np.concatenate([[0.0], np.cumsum(shared.value[features])])[bounds]
                sizes = np.sqrt(np.maximum(1, np.diff(bounds)))
                scores.append(_probability(np.diff(sums) / sizes + shared.value[_BIAS]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - _L1, 0)
    return -shrunk / ((_BETA + np.sqrt(n)) / _ALPHA + _L2)


def _probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))
