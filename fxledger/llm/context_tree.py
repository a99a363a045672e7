"""A byte-level language model by context-tree weighting, and its text scores.

Each byte is eight binary decisions.  Every decision is predicted from the bytes
before it, at every context length from zero to ``DEPTH``, with a
Krichevsky-Trofimov estimate at each; the tree's weights mix all lengths.  Since
the weighted probability depends on counts alone, the tree is learned from the
distinct sequences of ``DEPTH + 1`` bytes and their counts, which Spark gathers
from the whole training corpus.  The context bytes nearest to the predicted one
divide the tree into subtrees that tasks work on separately; only the levels
above them, of bounded size, are joined in one place.

A text is read as its words, lower-cased (A-Z) and joined by one space, and an
end mark.  The unigram baseline counts the same words, and one end for each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fxledger.llm.exchange import (
    Lookup,
    by_row,
    count_chunks,
    in_blocks,
    in_chunks,
    texts_of,
    unpacked,
)
from fxledger.llm.words import hash_words, mixed
from fxledger.session import new_run_dir

# Bytes of context.  A context and the byte after it fit in a 64-bit key.
DEPTH = 5
# Levels above the subtrees: contexts of fewer bytes than this.
SPLIT = 2
# Contexts begin with this byte before a text, and each text ends with it.
_END = 0
_END_TOKEN = np.uint64(0)

_COUNTS = pa.schema(
    [("part", pa.int32()), ("kind", pa.string()), ("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]
)
_TOP = pa.schema(
    [("level", pa.int32()), ("node", pa.int64()), ("zeros", pa.int64()), ("ones", pa.int64()), ("below", pa.float64())]
)
_ANSWER = pa.schema([("chunk", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("values", pa.binary())])
_SCORES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("base_score", pa.float64()),
        ("score", pa.float64()),
    ]
)


@dataclass(frozen=True)
class ContextTree:
    """A learned model: counts as a stored table, and the levels above its subtrees."""

    counts: DataFrame
    parts: int
    top: dict
    train_tokens: int
    distinct_tokens: int


def fit(docs: DataFrame, chunk_bytes: int = 16 << 20) -> ContextTree:
    """Learn from every text of ``docs``; null texts count as empty ones.

    The counts are written to the session's shared folder and grow with the
    number of distinct byte sequences and words.
    """
    spark = docs.sparkSession
    parts = count_chunks(docs, chunk_bytes)
    folder = new_run_dir(spark, "context-tree")
    texts = docs.select(F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = _Tally(), _Tally()
        for batch in batches:
            for block in in_blocks([text or b"" for text in batch["text"].to_pylist()]):
                grams.add(_sequences(block)[0])
                words.add(_tokens(block)[0])
        for kind, tally in (("bytes", grams), ("words", words)):
            yield from _packed(kind, 0, _by_part(kind, *tally.sums(), parts)).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = unpacked(table["keys"], np.uint64), unpacked(table["counts"], np.int64)
        keys, counts = _summed(keys, counts)
        row = [[table[c][0].as_py()] for c in ("part", "kind")]
        return pa.table([*row, [0], [keys.tobytes()], [counts.tobytes()]], schema=_COUNTS)

    sent = texts.mapInArrow(count, from_arrow_schema(_COUNTS))
    merged = sent.groupBy("part", "kind").applyInArrow(merge, from_arrow_schema(_COUNTS))
    merged.write.parquet(folder)
    counts = spark.read.parquet(folder)

    def subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch["keys"], batch["counts"]):
                levels = _learn(np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(n.as_py(), np.int64), SPLIT - 1)
                yield from pa.table(_top_rows(levels), schema=_TOP).to_batches()

    # At most 255 decisions for each of 256 contexts and for the empty one.
    sums = (
        counts.where("kind = 'bytes'")
        .mapInArrow(subtree_sums, from_arrow_schema(_TOP))
        .groupBy("level", "node")
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("below").alias("below"))
        .toPandas()
        .sort_values(["level", "node"])
    )
    totals = (
        counts.where("kind = 'words'")
        .mapInArrow(_token_totals, "tokens long, kinds long")
        .agg(F.sum("tokens"), F.sum("kinds"))
        .first()
    )
    return ContextTree(counts, parts, _top_levels(sums), totals[0] or 0, totals[1] or 0)


def score(docs: DataFrame, model: ContextTree, chunk_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the log10 probability that the model gives the text, and
    ``base_score`` the one of word unigrams smoothed by 0.1.  A null text counts as
    an empty one, which consists of its end mark.  An untrained model gives each
    binary decision one half and leaves ``base_score`` null.
    """
    chunks, parts, top = count_chunks(docs, chunk_bytes), model.parts, model.top
    total, distinct = model.train_tokens, model.distinct_tokens
    by_chunk = in_chunks(docs, chunks).groupBy("chunk")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        grams, words = _Tally(), _Tally()
        for block in in_blocks(texts_of(table)[1]):
            grams.add(_sequences(block)[0])
            words.add(_tokens(block)[0])
        asked = [
            _packed(kind, key[0].as_py(), _by_part(kind, tally.sums()[0], None, parts))
            for kind, tally in (("bytes", grams), ("words", words))
        ]
        return pa.concat_tables(asked)

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(table):
            return _ANSWER.empty_table()
        asked = unpacked(table["keys"], np.uint64)
        keys, which = np.unique(asked, return_inverse=True)
        known, n = unpacked(counts["keys"], np.uint64), unpacked(counts["counts"], np.int64)
        if key[1].as_py() == "words":
            at = Lookup(known).find(keys)
            values = np.where(at >= 0, np.append(n, 0)[at], 0)
        else:
            values = _predict(keys, _learn(known, n, SPLIT), top)
        values = by_row(values[which].astype(np.float64), table)
        return pa.table([table["chunk"], table["kind"], table["keys"], values], schema=_ANSWER)

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = {}
        for kind in ("bytes", "words"):
            own = answers.filter(pc.equal(answers["kind"], kind))
            values = unpacked(own["values"], np.float64)
            found[kind] = Lookup(unpacked(own["keys"], np.uint64)), values
        ids, texts = texts_of(table)
        rows = []
        for block in in_blocks(texts):
            (byte_lookup, log_p), (word_lookup, seen) = found["bytes"], found["words"]
            keys, starts = _sequences(block)
            scores = np.add.reduceat(log_p[byte_lookup.find(keys)], starts) / math.log(10)
            words, starts = _tokens(block)
            c = seen[word_lookup.find(words)]
            log_c = np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) if total else c * np.nan
            known = np.add.reduceat((c > 0).astype(np.int64), starts)
            rows.append([np.diff(starts, append=len(words)), known, np.add.reduceat(log_c, starts), scores])
        columns = [np.concatenate(x) for x in zip(*rows)]
        if not total:
            columns[2] = pa.nulls(len(ids), pa.float64())
        return pa.table([ids, *columns], schema=_SCORES)

    asked = by_chunk.applyInArrow(ask, from_arrow_schema(_COUNTS))
    answers = (
        asked.groupBy("part", "kind")
        .cogroup(model.counts.groupBy("part", "kind"))
        .applyInArrow(answer, from_arrow_schema(_ANSWER))
    )
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(add_up, from_arrow_schema(_SCORES))


def score_held_out(docs: DataFrame, held_out: Column, chunk_bytes: int = 16 << 20) -> DataFrame:
    """Scores of all documents by a model of those that ``held_out`` doesn't mark.

    Adds ``train_tokens``, the number of tokens the model has learned from.
    """
    model = fit(docs.where(~held_out), chunk_bytes)
    return score(docs, model, chunk_bytes).withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def _sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Key of every byte with its context, the nearest context byte highest.

    Also returns where each text's keys start.
    """
    start, end = bytes([_END]) * DEPTH, bytes([_END])
    parts = [b"".join((start, b" ".join(text.lower().split()), end)) for text in texts]
    letters = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
    sizes = np.array([len(part) for part in parts])
    keys = letters[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= letters[DEPTH - back : len(letters) - back] << np.uint64(8 * (DEPTH + 1 - back))
    # The bytes before a text are contexts only.
    begins = np.cumsum(sizes)[:-1]
    own = np.ones(len(keys), bool)
    own[(begins[:, None] - DEPTH + np.arange(DEPTH)).ravel()] = False
    sizes = sizes - DEPTH
    return keys[own], np.cumsum(sizes) - sizes


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and text end, and where each text's tokens start."""
    words, bounds = hash_words([text.lower() for text in texts])
    tokens = np.insert(words, bounds[1:], _END_TOKEN)
    return tokens, bounds[:-1] + np.arange(len(texts))


class _Tally:
    """Counts of keys, summed up whenever a block of them is full."""

    def __init__(self):
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size >= 4 << 20:
            self.sums()

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        if self.waiting:
            keys, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            self.waiting, self.size = [], 0
            self.keys, self.counts = _summed(
                np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
            )
        return self.keys, self.counts


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _by_part(kind: str, keys: np.ndarray, counts: np.ndarray | None, parts: int) -> list[tuple]:
    """(part, keys, counts), packed: words by their hash, sequences by their nearest context."""
    if kind == "bytes":
        part = mixed(keys >> np.uint64(8 * (DEPTH + 1 - SPLIT))) % np.uint64(parts)
    else:
        part = mixed(keys) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    keys, counts = keys[order], None if counts is None else counts[order]
    return [
        (int(p), keys[a:b].tobytes(), b"" if counts is None else counts[a:b].tobytes())
        for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
        if b > a
    ]


def _packed(kind: str, chunk: int, rows: list[tuple]) -> pa.Table:
    parts, keys, counts = zip(*rows) if rows else ((), (), ())
    return pa.table([parts, [kind] * len(rows), [chunk] * len(rows), keys, counts], schema=_COUNTS)


def _token_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.frombuffer(c.as_py(), np.int64) for c in batch["counts"]]
        yield pa.RecordBatch.from_pydict({"tokens": [int(c.sum()) for c in counts], "kinds": [len(c) for c in counts]})


# The tree.  A level maps each of the eight bit positions to its decisions: sorted
# nodes (context, then the bits already known), counts of zeros and ones, and the
# log of the weight that the node's own estimate has against longer contexts.


def _learn(keys: np.ndarray, counts: np.ndarray, until: int) -> dict:
    """Levels from DEPTH up to ``until``; the last also has its nodes' weighted sums."""
    levels = {}
    below = None
    for depth in range(DEPTH, until - 1, -1):
        at, n = keys, counts
        if depth < DEPTH:
            shift = np.uint64(8 * (DEPTH - depth) + 8)
            at, n = _summed((keys >> shift << np.uint64(8)) | (keys & np.uint64(255)), counts)
        level, weighted = [], []
        for bit in range(8):
            nodes = at >> np.uint64(8 - bit)
            first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]][: len(nodes)])
            is_one = (at >> np.uint64(7 - bit)) & np.uint64(1)
            all_, ones = (np.add.reduceat(x, first) if len(first) else n for x in (n, n * is_one.astype(np.int64)))
            nodes = nodes[first]
            children = None
            if below is not None:
                # The context byte farthest away stands just above the known bits.
                known = np.uint64((1 << bit) - 1)
                parent = (below[bit][0] >> np.uint64(8 + bit) << np.uint64(bit)) | (below[bit][0] & known)
                children = np.bincount(np.searchsorted(nodes, parent), below[bit][1], len(nodes))
            own, log_weight, total = _weigh(all_ - ones, ones, children)
            level.append((nodes, all_ - ones, ones, log_weight, children))
            weighted.append((nodes, total))
        levels[depth] = level
        below = weighted
    return levels


def _weigh(zeros: np.ndarray, ones: np.ndarray, children: np.ndarray | None) -> tuple:
    """The estimate's log probability, its log weight, and the node's log probability."""
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)
    if children is None:
        return own, np.zeros(len(own)), own
    total = np.logaddexp(own, children) - math.log(2)
    return own, own - math.log(2) - total, total


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    y = x + 8.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    product = np.ones_like(y)
    for i in range(8):
        product = product * ((x + i) / (x + 8.0))
    return series - np.log(product) - 8 * np.log(x + 8.0)


def _top_rows(levels: dict) -> list:
    """The nodes of level SPLIT - 1, with what this part's subtrees add to them."""
    rows = [np.concatenate([level[i] for level in levels[SPLIT - 1]]) for i in (0, 1, 2, 4)]
    bits = np.repeat(np.arange(8, dtype=np.int32), [len(level[0]) for level in levels[SPLIT - 1]])
    return [bits, rows[0].astype(np.int64), *rows[1:]]


def _top_levels(sums) -> dict:
    """Levels SPLIT - 1 to 0 from the sums over all parts."""
    levels, below = {}, None
    groups = {int(bit): g for bit, g in sums.groupby("level")}
    for depth in range(SPLIT - 1, -1, -1):
        level, weighted = [], []
        for bit in range(8):
            if below is None:
                g = groups.get(bit)
                if g is None:
                    return {}
                nodes, zeros, ones, children = (g[c].to_numpy() for c in ("node", "zeros", "ones", "below"))
                nodes = nodes.astype(np.uint64)
            else:
                old, total, zeros, ones = below[bit]
                parent = (old >> np.uint64(8 + bit) << np.uint64(bit)) | (old & np.uint64((1 << bit) - 1))
                nodes, which = np.unique(parent, return_inverse=True)
                children = np.bincount(which, total)
                zeros, ones = (np.bincount(which, x).astype(np.int64) for x in (zeros, ones))
            _, log_weight, total = _weigh(zeros, ones, children)
            level.append((nodes, zeros, ones, log_weight, children))
            weighted.append((nodes, total, zeros, ones))
        levels[depth] = level
        below = weighted
    return levels


def _predict(keys: np.ndarray, levels: dict, top: dict) -> np.ndarray:
    """Natural log of the probability of each key's last byte after its context."""
    result = np.zeros(len(keys))
    levels = top | levels
    byte = keys & np.uint64(255)
    for bit in range(8):
        is_one = ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(bool)
        mixed = np.full(len(keys), 0.5)
        for depth in range(DEPTH, -1, -1):
            if depth not in levels:
                continue
            nodes, zeros, ones, log_weight, _ = levels[depth][bit]
            if not len(nodes):
                continue
            context = keys >> np.uint64(8 * (DEPTH - depth) + 8) << np.uint64(8)
            wanted = (context | byte) >> np.uint64(8 - bit)
            at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
            seen = nodes[at] == wanted
            own = (np.where(is_one, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1.0)
            weight = np.exp(log_weight[at])
            mixed = np.where(seen, weight * own + (1 - weight) * mixed, mixed)
        result += np.log(mixed)
    return result
