"""Quality rules learned as a decision list over text statistics.

Sequential covering finds one rule after another: a conjunction of thresholds
grows while it separates the labels better, is pruned on rows it has not seen, and
the rows it covers are set aside for the next search.  The list is then one chain of
``CASE WHEN`` conditions, which people can read and Spark evaluates like any other
expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.exchange import in_blocks
from fxledger.llm.words import covered, hash_words, window_hashes

SYMBOLS = "#*$%&|<>"
# Length of the word windows whose repetition within a text counts.
REPEAT_WINDOW = 8

# Limits of the basic rules, which no learned rule overrides.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_same_words")

# What rules compare: shares and averages, so that they hold for texts of any length.
MEASURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "same_word_share": "n_same_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and counts of its whole text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters of ``SYMBOLS``; ``n_lines`` with a word, and ``n_dup_lines`` of them
    equal to an earlier one; ``n_repeat_words``, the words in 8-word windows that
    occur twice or more, the first one included; ``n_upper``, the capitals A-Z; and
    ``n_same_words``, words equal to the one before.  All are 0 for null texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in in_blocks([text or "" for text in batch["text"].to_pylist()]):
                encoded = [text.encode() for text in block]
                words, bounds = hash_words(encoded)
                windows = window_hashes(words, REPEAT_WINDOW)
                for text, raw, begin, end in zip(block, encoded, bounds[:-1], bounds[1:]):
                    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\v\f")]
                    rows.append(
                        (
                            end - begin,
                            len(text) - sum(map(text.count, " \t\n\r\v\f")),
                            sum(map(raw.count, _SYMBOL_BYTES)),
                            len(lines) - len(set(lines)),
                            _repeated(windows[begin : max(begin, end - REPEAT_WINDOW + 1)], end - begin),
                            len(lines),
                            len(raw) - len(raw.translate(None, _CAPITALS)),
                            int((words[begin + 1 : end] == words[begin : end - 1][: max(0, end - begin - 1)]).sum()),
                        )
                    )
            columns = np.array(rows, np.int64).reshape(-1, len(_COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *_COUNTS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


_SYMBOL_BYTES = [symbol.encode() for symbol in SYMBOLS]
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def _repeated(windows: np.ndarray, n_words: int) -> int:
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    return int(covered(starts, REPEAT_WINDOW, n_words).sum())


def fails_basics() -> Column:
    """Too few words, or too many of them in repeated windows."""
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return (F.col("n_words") < MIN_WORDS) | repeated


@dataclass(frozen=True)
class Rule:
    """Documents that meet every (measure, is_above, threshold) get the verdict."""

    conditions: tuple[tuple[str, bool, float], ...]
    keep: bool

    def __str__(self) -> str:
        tests = (f"{name} {'>' if above else '<='} {limit:g}" for name, above, limit in self.conditions)
        return f"{'keep' if self.keep else 'reject'} if {' and '.join(tests)}"


def learn_rules(
    labelled: pd.DataFrame, min_precision: float = 0.9, min_cover: int = 5, max_rules: int = 20
) -> list[Rule]:
    """A decision list that rejects bad documents, from MEASURES and ``label`` (0: bad).

    Every third row is kept back to prune rules.  A rule must cover ``min_cover`` bad
    rows and be right for a share of ``min_precision``, or the search ends.  Without
    bad rows, the list is empty.
    """
    values = labelled[list(MEASURES)].to_numpy(float)
    bad = labelled["label"].to_numpy() == 0
    prune = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules:
        conditions = _grow(values[left & ~prune], bad[left & ~prune], min_cover)
        conditions = _prune(conditions, values[left & prune], bad[left & prune])
        hit = left & _meets(values, conditions)
        if not conditions or bad[hit].sum() < min_cover or bad[hit].mean() < min_precision:
            break
        names = list(MEASURES)
        rules.append(Rule(tuple((names[i], above, limit) for i, above, limit in conditions), keep=False))
        left &= ~hit
    return rules


def _grow(values: np.ndarray, bad: np.ndarray, min_cover: int) -> list[tuple]:
    """Add the threshold with the greatest information gain until no good row is left."""
    conditions, rows = [], np.ones(len(bad), bool)
    while bad[rows].sum() >= min_cover and not bad[rows].all() and len(conditions) < 4:
        x, y = values[rows], bad[rows]
        before, best = np.log2(y.mean()), (0.0, None)
        for i in range(x.shape[1]):
            order = np.argsort(x[:, i], kind="stable")
            column, ranked = x[order, i], y[order]
            ends = np.flatnonzero(column[1:] > column[:-1])
            below, n_below = np.cumsum(ranked)[ends], ends + 1
            for above, hits, n in ((False, below, n_below), (True, y.sum() - below, len(y) - n_below)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hits >= min_cover, hits * (np.log2(hits / n) - before), 0.0)
                if len(gain) and gain.max() > best[0]:
                    at = ends[gain.argmax()]
                    best = gain.max(), (i, above, float((column[at] + column[at + 1]) / 2))
        if best[1] is None:
            break
        conditions.append(best[1])
        rows &= _meets(values, [best[1]])
    return conditions


def _prune(conditions: list[tuple], values: np.ndarray, bad: np.ndarray) -> list[tuple]:
    """The shortest beginning of the rule that is worth most on rows kept back."""

    def worth(n: int) -> float:
        hit = _meets(values, conditions[:n])
        return (bad[hit].sum() - 3 * (~bad[hit]).sum()) / max(1, bad.sum())

    return conditions[: max(range(1, len(conditions) + 1), key=worth)] if conditions else []


def _meets(values: np.ndarray, conditions: list[tuple]) -> np.ndarray:
    hit = np.ones(len(values), bool)
    for i, above, limit in conditions:
        hit &= (values[:, i] > limit) == above
    return hit


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: the first rule that fits decides, and without one it does."""
    chain = None
    for rule in rules:
        tests = F.lit(True)
        for name, above, limit in rule.conditions:
            value = F.expr(MEASURES[name])
            tests = tests & (value > limit if above else value <= limit)
        chain = (F if chain is None else chain).when(tests, F.lit(rule.keep))
    return F.lit(True) if chain is None else chain.otherwise(F.lit(True))


def judged(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed`` and ``kept``; only documents that pass the basics can stay."""
    return statistics.withColumn("base_failed", fails_basics()).withColumn(
        "kept", ~F.col("base_failed") & verdict(rules)
    )


def learn_from(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from ``labels`` (doc_id, quality), a bounded sample, and the texts of ``docs``.

    The statistics of the labelled rows are collected, so the sample must fit there.
    """
    known = F.broadcast(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")))
    rows = text_statistics(docs.select("doc_id", "text").join(known, "doc_id", "left_semi"))
    rows = rows.where(~fails_basics()).join(known, "doc_id")
    measures = [F.expr(expression).cast("double").alias(name) for name, expression in MEASURES.items()]
    return learn_rules(rows.select("doc_id", "label", *measures).toPandas().sort_values("doc_id"))
