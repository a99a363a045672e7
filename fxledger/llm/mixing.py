"""Mixing sources to target sizes by pivotal rounding.

Every document of a source should appear the same fractional number of times.
Whole copies are certain; what is left over is a probability that must become 0 or
1.  Two documents with fractions meet, and words are moved between their
expectations until one of them is settled.  A fair draw chooses the direction, so
each document keeps its chance while the source's expected words stay the same.
Blocks of documents do this side by side and leave one open document each; those
meet in the next level of a tree.  A source thus misses its target by less than
one document.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.words import WORD_PATTERN
from fxledger.operators.joins import SizedSide
from fxledger.operators.ranking import with_positions

# Documents that one task settles in one go, and open ones that meet in the next level.
_BLOCK = 4096


def targets(sources: DataFrame, weights: tuple[int, ...], percent: int, most_copies: int) -> DataFrame:
    """``sources`` with ``target``, the words that each should give.

    ``size`` has the words of each ``source``.  Sources in the order of their names,
    the null one last, have ``weights`` in turn, and share ``percent`` % of all words
    by them.  No target exceeds ``most_copies`` times its source; what is over goes to
    the others by weight.
    """
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int")
    weighted = with_positions(sources, [F.col("source").asc_nulls_last()]).select(
        *sources.columns,
        F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
        (F.col("size") * most_copies).alias("most"),
    ).checkpoint()
    # Words for each unit of weight.  Each round shares out what full sources leave.
    level = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * level
        sums = weighted.agg(
            F.sum("size").alias("words"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not sums.weight:
            break
        raised = (sums.words * percent / 100 - sums.given) / sums.weight
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("most").cast("double"), F.col("weight") * level)
    return weighted.select(*sources.columns, target.alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    percent: int = 150,
    most_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken.

    ``size`` counts the words of ``text`` (null: none), ``copies`` says how often the
    mix has the document, and ``taken`` is their product.  Null is a source of its
    own.  The same rows and ``seed`` always give the same copies.  Rows that share a
    doc_id are separate documents.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    plan = SizedSide.of(
        targets(totals, weights, percent, most_copies).select(
            F.col("source").alias("its_source"),
            F.col("size").alias("source_size"),
            "target",
            F.ceil(F.col("n") / _BLOCK).alias("blocks"),
            (F.col("target") / F.greatest("size", F.lit(1))).alias("share"),
        )
    )
    rows = sized.join(plan.side(), F.col("source").eqNullSafe(F.col("its_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor("share").alias("whole"),
        (F.col("share") - F.floor("share")).alias("p"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "blocks").alias("block"),
    )
    blocks = plan.df.agg(F.max("blocks")).first()[0] or 1
    settled, level = None, 0
    while True:
        last = blocks == 1

        rows = rows.groupBy("source", "block").applyInPandas(
            _settle((seed, level), last), rows.schema
        ).checkpoint()
        done = rows if last else rows.where("p in (0, 1)")
        settled = done if settled is None else settled.union(done)
        if last:
            break
        rows = rows.where("p not in (0, 1)").withColumn("block", F.floor(F.col("block") / _BLOCK))
        blocks, level = -(-blocks // _BLOCK), level + 1
    copies = (F.col("whole") + F.col("p")).cast("long")
    return settled.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _settle(seed: tuple, last: bool):
    """Settles the documents of one source and block, always with the same draws."""

    def settle(key, block):
        random = np.random.RandomState(zlib.crc32(repr((*seed, *key)).encode()))
        block = block.sort_values(["size", "doc_id"], ascending=False)
        p = _settled(block["size"].to_numpy(), block["p"].to_numpy(), random, last)
        return block.assign(p=p)

    return settle


def _settled(sizes: np.ndarray, chances: np.ndarray, random: np.random.RandomState, last: bool) -> np.ndarray:
    """Make all chances 0 or 1 but one, or that one too if it is the ``last``."""
    chances = chances.astype(float).copy()
    draws = random.random_sample(len(chances))
    open_ = None
    for i, size in enumerate(sizes.tolist()):
        p = chances[i]
        if size == 0 or p < 1e-9 or p > 1 - 1e-9:
            chances[i] = round(p) if size else 0.0
            continue
        if open_ is None:
            open_ = i
            continue
        q, other = chances[open_], sizes[open_]
        # Words that can move to the one document or to the other until one is settled.
        up, down = min((1 - p) * size, q * other), min(p * size, (1 - q) * other)
        moved = up if draws[i] * (up + down) < down else -down
        p, q = p + moved / size, q - moved / other
        is_open = [1e-9 < x < 1 - 1e-9 for x in (p, q)]
        chances[i], chances[open_] = (x if o else round(x) for x, o in zip((p, q), is_open))
        open_ = i if is_open[0] else open_ if is_open[1] else None
    if last and open_ is not None:
        chances[open_] = float(draws[0] < chances[open_])
    return chances
