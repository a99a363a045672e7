"""Language of a text by multinomial naive Bayes over hashed character n-grams.

A text is read as its letters, lower-cased, with every run of other characters
as one blank.  Sequences of one to ``LONGEST`` of these are hashed into
``2 ** BITS`` features.  Spark sums the features of each language over all labelled
texts; the matrix of log-probabilities, whose size the languages and features
bound, goes to every task, which scores whole batches of texts with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.exchange import in_blocks

BITS = 16
LONGEST = 4
# Smoothing of a feature's count in each language.
_PRIOR = 0.5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower[0])
    return table


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, and the number of the text that each is from."""
    codes = np.frombuffer("\n".join(["", *texts]).encode("utf-32-le"), np.uint32)
    letters = _letters()[codes]
    # Each text follows a blank; of other runs of blanks, the first one stays.
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    keep[starts] = True
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(starts, append=len(codes)))
    letters, owners = letters[keep], owners[keep]
    features, of = [], []
    hashes = np.zeros(len(letters), np.uint32)
    for length in range(1, LONGEST + 1):
        n = len(letters) - length + 1
        if n <= 0:
            break
        hashes = hashes[:n] * np.uint32(0x01000193) + letters[length - 1 :] + np.uint32(length)
        # A single blank tells nothing, and neither does a sequence over two texts.
        own = owners[:n] == owners[length - 1 :] if length > 1 else letters > 0
        features.append((hashes[own] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        of.append(owners[:n][own])
    return np.concatenate(features).astype(np.int64), np.concatenate(of)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probability of each feature in each language, from rows of ``text`` and ``lang``.

    Rows without a language are ignored.  A language needs a letter in one of its texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            texts = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for block in in_blocks(own):
                    features, _ = _features(block)
                    counts[lang] = counts.get(lang, 0) + np.bincount(features, minlength=1 << BITS)
        for lang, own in counts.items():
            feature = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(feature), pa.string()), pa.array(feature), pa.array(own[feature])],
                ["lang", "feature", "n"],
            )

    counts = (
        labelled.where("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(count, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    model = {}
    for lang, own in sorted(counts.groupby("lang")):
        smoothed = np.full(1 << BITS, _PRIOR)
        smoothed[own["feature"].to_numpy()] += own["n"].to_numpy()
        model[lang] = np.log(smoothed / smoothed.sum())
    return model


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    ``score`` is the probability of the predicted language among the learned ones.
    Texts that are null or have no letter, and all texts under an empty model, are
    ``und`` with score 0.  Equal scores go to the language first in the alphabet.
    """
    langs, matrix = list(model), np.array(list(model.values()))
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for block in in_blocks([text or "" for text in batch["text"].to_pylist()]):
                features, of = _features(block)
                n_letters = np.bincount(of, minlength=len(block))
                if not langs:
                    best += [UNKNOWN] * len(block)
                    scores += [0.0] * len(block)
                    continue
                logs = np.array([np.bincount(of, row[features], len(block)) for row in shared.value])
                top = logs.argmax(axis=0)
                p = 1 / np.exp(logs - logs.max(axis=0)).sum(axis=0)
                known = n_letters > 0
                best += [langs[i] if ok else UNKNOWN for i, ok in zip(top, known)]
                scores += np.where(known, p, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )
