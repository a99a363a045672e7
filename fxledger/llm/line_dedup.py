"""Removing runs of lines that already occurred earlier in the corpus.

The corpus is one long sequence of line numbers, and its suffixes are sorted by
prefix doubling: ranks by the first ``h`` lines of two suffixes, ``h`` lines apart,
give the ranks by the first ``2 h``.  Suffixes of equal rank are an interval of the
suffix array whose common prefix has at least that length.  Sorting stops at
``min_lines``, where every such interval is a repeated run: its first occurrence
stays, and later ones, which overlap along longer runs, are removed.  Suffixes that
are alone in their interval can't repeat and drop out of the next round.

Fewer lines are a run too if they have ``min_words`` words, since a long passage may
stand on one line between others that don't repeat.  Such runs are looked for at
every length below ``min_lines``.

Everything is joins, windows over a document's lines, and grouped counts.  Ranks
are given to distinct keys, so a line found everywhere is sorted once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.words import WORD_PATTERN

REMOVED = "removed_lines"
_DOC = ["id", "hash"]


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """The rows and columns of ``docs`` with repeated lines gone from ``text``.

    Adds ``removed_lines``, the number of lines gone, in place of a column of that
    name.  A run is at least ``min_lines`` lines in a row, blank ones aside, or fewer
    with at least ``min_words`` words together.  It repeats if it also begins earlier:
    in a document with a smaller doc_id, or further up.  Blank lines stay.  Null texts
    stay null, and a text whose lines all go is empty.
    Rows with equal doc_id and text count as one document; a null doc_id comes first.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("hash"),
        "text",
        # Whatever else the rows have can't clash with names used here.
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
    )
    lines = _lines(keyed)
    shared = lines.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    # Counted first, the join deals out its rows by itself and can split frequent lines.
    lines = lines.join(shared.checkpoint(), "rank")
    # Repeated runs have shared lines only, so a count over these gives their words.
    by_place = Window.partitionBy(*_DOC).orderBy("place")
    lines = lines.withColumn("end", F.sum("words").over(by_place)).checkpoint()

    suffixes = lines.select(*_DOC, "place", "rank", (F.col("end") - F.col("words")).alias("begin"), "end")
    sorted_by, copies = 1, []
    while sorted_by < min_lines:
        copies.append(_copies(suffixes.where(_words() >= min_words), sorted_by))
        step = min(sorted_by, min_lines - sorted_by)
        for less in range(1, step):
            copies.append(_copies(_sort_further(suffixes, less, min_words), sorted_by + less))
        suffixes = _sort_further(suffixes, step)
        sorted_by += step
    copies.append(_copies(suffixes, min_lines))

    # A line goes if a copied run that begins at it or above ends below it.
    marked = reduce(DataFrame.unionByName, copies, lines.select(*_DOC, "place", "line", F.lit(0).alias("until")))
    removed = (
        marked.withColumn("until", F.max("until").over(by_place))
        .where("line is not null and until > place")
        .groupBy(*_DOC)
        .agg(F.collect_list("line").alias("gone_lines"))
    )
    split = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "gone_lines")
    text = F.array_join(F.transform(kept, lambda i: F.get(F.col("all_lines"), i)), "\n")
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("text", REMOVED)]
    result = _null_safe_join(keyed, removed, _DOC).withColumn(
        "all_lines", F.when(F.col("gone_lines").isNotNull(), split)
    )
    return result.select(
        *others,
        F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.coalesce(F.size("gone_lines"), F.lit(0)).alias(REMOVED),
    ).select(*[c for c in docs.columns if c.lower() != REMOVED], REMOVED)


def _lines(keyed: DataFrame) -> DataFrame:
    """(document, line in the text, place among the lines with a word, rank by that line, its words)."""
    numbered = F.transform(
        F.split("text", "\n", -1),
        lambda line, i: F.struct(
            i.alias("line"),
            F.xxhash64(line).alias("rank"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        ),
    )
    worded = F.filter(numbered, lambda x: x["words"] > 0)
    return (
        keyed.select(*_DOC, F.posexplode(worded).alias("place", "x"))
        .select(*_DOC, "place", "x.line", "x.rank", "x.words")
        .distinct()
    )


def _words() -> Column:
    """Words of the lines that a suffix is sorted by."""
    return F.col("end") - F.col("begin")


def _sort_further(suffixes: DataFrame, step: int, min_words: int = 0) -> DataFrame:
    """Rank suffixes by ``step`` more lines; those without an equal or enough words drop out."""
    ahead = Window.partitionBy(*_DOC).orderBy("place").rangeBetween(step, step)
    pairs = suffixes.withColumns({"next": F.max("rank").over(ahead), "end": F.max("end").over(ahead)})
    pairs = pairs.where(F.col("next").isNotNull() & (_words() >= min_words))
    ranks = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
    ranks = ranks.orderBy("rank", "next").select(
        "rank", "next", F.monotonically_increasing_id().alias("new_rank")
    )
    return (
        pairs.join(ranks.checkpoint(), ["rank", "next"])
        .select(*_DOC, "place", F.col("new_rank").alias("rank"), "begin", "end")
        .checkpoint()
    )


def _copies(suffixes: DataFrame, length: int) -> DataFrame:
    """Where runs of ``length`` lines begin and end that have an equal one earlier."""
    place = F.struct(*_DOC, "place")
    first = suffixes.groupBy("rank").agg(F.min(place).alias("first"))
    return (
        suffixes.join(first.checkpoint(), "rank")
        .where(place != F.col("first"))
        .select(*_DOC, "place", F.lit(None).cast("int").alias("line"), (F.col("place") + length).alias("until"))
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys are equal."""
    renamed = right.withColumnsRenamed({key: f"{key}_r" for key in keys})
    on = [F.col(key).eqNullSafe(F.col(f"{key}_r")) for key in keys]
    return left.join(renamed, on, "left").drop(*(f"{key}_r" for key in keys))
