"""Groups of near-copies by an inverted join over MinHash signatures.

Every document is posted under its signature's (coordinate, value) pairs.  Two
documents as similar as asked agree in at least ``threshold`` coordinates, all but
surely, so it is enough to post each under its rarest pairs: as many as remain
when ``threshold - 1`` are left out.  Pairs that only common passages share are
thereby left out first, and pairs that one document alone has post nothing.

Documents with equal shingle sets are one class, judged once.  Within a posting
list, every class is first compared with one member only: the most central one,
whose signature has the most company over the corpus.  In a group of near-copies
that is the text that the others were made from, or one close to it.  What that links
needs no further comparison, so a large group costs as many comparisons as it has
members.  At last, the classes of a list that are still apart are compared in full.
That comparison is between short sketches, within the join, so that hardly any other
than similar pairs leave it: each bit of a sketch tells whether an odd number of
shingles falls on it, and two sets differ in at least as many shingles as their
sketches do in bits.  Each link is confirmed on the full shingle sets.

What is counted for each list is written before it is joined with the lists, so that
the join deals out its rows by itself and can split long lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.components import components
from fxledger.llm.exchange import in_blocks
from fxledger.llm.words import hash_words, inside, window_hashes

# Chance that a pair exactly as similar as asked is missed.
_MISS = 2e-6
# 64-bit parts of a sketch.
_SKETCH = 8
# Rounds that compare with one member of each posting list before the full one.
_STAR_ROUNDS = 2


def match_threshold(coordinates: int, percent: int) -> int:
    """Coordinates in which a pair of ``percent`` similarity agrees with near certainty."""
    p, below = percent / 100, 0.0
    for matches in range(coordinates + 1):
        below += math.comb(coordinates, matches) * p**matches * (1 - p) ** (coordinates - matches)
        if below > _MISS:
            return max(matches, 1)
    return coordinates


def near_copies(
    docs: DataFrame, percent: int = 80, shingle: int = 5, coordinates: int = 48
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Links documents whose sets of ``shingle``-word sequences have an intersection
    of at least ``percent`` % of their union.  Words are compared with A-Z
    lower-cased.  A text with fewer words is one sequence; null texts and texts
    without words have an empty set and stay alone.  ``component_id`` is the
    smallest doc_id that links lead to, and ``kept`` marks that document.  Rows
    with a null doc_id stay alone and are kept.  Other columns are ignored.
    """
    threshold = match_threshold(coordinates, percent)
    posted = coordinates - threshold + 1
    signed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: _signatures(batches, shingle, coordinates),
        "doc_id long, n_shingles long, set_hash long, signature array<long>, sketch array<long>",
    ).checkpoint()

    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    classes = with_words.groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("class"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")
    ).checkpoint()

    postings = _postings(classes, coordinates, posted, percent).withColumn("component", F.col("class")).checkpoint()
    # Only classes that share a list can be compared, so only their texts are moved again.
    texts = docs.select(F.col("doc_id").cast("long").alias("class"), F.col("text").cast("binary").alias("text"))
    texts = texts.join(postings.select("class").distinct(), "class", "left_semi").checkpoint()
    apart, links = postings, []
    for round_ in range(_STAR_ROUNDS):
        pairs = _with_one(apart, round_).distinct()
        links.append(_confirmed(pairs, classes, texts, threshold, percent, shingle).checkpoint())
        apart = _apart(_joined(apart, links[-1])).checkpoint()
    groups = components(reduce(DataFrame.union, links))
    apart = _apart(_labelled(apart.drop("component"), groups)).checkpoint()
    if not apart.isEmpty():
        pairs = _still_apart(apart.join(classes.select("class", "n_shingles", "sketch"), "class"), percent).distinct()
        more = _confirmed(pairs, classes, texts, threshold, percent, shingle).checkpoint()
        if not more.isEmpty():
            groups = components(reduce(DataFrame.union, [*links, more]))
    members = with_words.join(
        _labelled(classes, groups).select("n_shingles", "set_hash", "component"),
        ["n_shingles", "set_hash"],
    )
    alone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component", F.col("doc_id"))
    return members.select("doc_id", "n_shingles", "component").union(
        alone.select("doc_id", "n_shingles", "component")
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _shingle_sets(texts: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    words, bounds = hash_words([text.lower() for text in texts])
    windows = window_hashes(words, shingle)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= shingle:
            yield np.unique(windows[begin : end - shingle + 1])
        else:
            yield window_hashes(words[begin:end], end - begin) if end > begin else words[:0]


def _signatures(
    batches: Iterator[pa.RecordBatch], shingle: int, coordinates: int
) -> Iterator[pa.RecordBatch]:
    random = np.random.RandomState(7)
    flips, factors = (random.randint(0, 2**63, (coordinates, 1)).astype(np.uint64) for _ in range(2))
    factors |= np.uint64(1)
    for batch in batches:
        sizes, hashes, signatures, sketches = [], [], [], []
        for block in in_blocks([text or b"" for text in batch["text"].to_pylist()]):
            for found in _shingle_sets(block, shingle):
                sizes.append(len(found))
                hashes.append(np.bitwise_xor.reduce(found * factors[0]) if len(found) else np.uint64(0))
                lowest = np.full(coordinates, 2**64 - 1, np.uint64)
                for start in range(0, len(found), 1 << 14):
                    spread = (found[start : start + (1 << 14)] ^ flips) * factors
                    lowest = np.minimum(lowest, spread.min(axis=1))
                signatures.append(lowest.view(np.int64))
                on_bit = np.bincount((found % np.uint64(64 * _SKETCH)).astype(np.int64), minlength=64 * _SKETCH)
                sketches.append(np.packbits(on_bit % 2 == 1).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(np.array(hashes, np.uint64).view(np.int64)),
                _lists(signatures, coordinates),
                _lists(sketches, _SKETCH),
            ],
            ["doc_id", "n_shingles", "set_hash", "signature", "sketch"],
        )


def _lists(rows: list[np.ndarray], length: int) -> pa.ListArray:
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * length), pa.array(flat))


def _postings(
    classes: DataFrame, coordinates: int, posted: int, percent: int
) -> DataFrame:
    """(value, class, company): each class under its ``posted`` rarest pairs that others have too.

    ``value`` is a hash of the coordinate and its value.  ``company`` adds up how many
    classes have each pair of the class.

    Similar sets have similar sizes.  So a list is divided by size, in steps of the
    ratio that two sizes may have, and a class is posted for its own and the next step.
    """
    step = F.floor(F.log("n_shingles") / math.log(100 / min(percent, 99)) + 1e-9)
    pairs = classes.select(
        "class", "signature", F.explode(F.array(step, step + 1)).alias("step")
    ).select("class", "step", F.posexplode("signature").alias("coordinate", "value"))
    pairs = pairs.select("class", "step", F.xxhash64("coordinate", "value", "step").alias("value"))
    shared = pairs.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # Pairs that no other class has are the rarest and use up places first.
    rare_first = F.array_sort(F.collect_list(F.struct("n", "value")))
    return (
        pairs.join(shared.checkpoint(), ["value"])
        .groupBy("class", "step")
        .agg(rare_first.alias("pairs"))
        .withColumn("places", F.greatest(F.lit(0), posted - coordinates + F.size("pairs")))
        .withColumn("company", F.aggregate("pairs", F.lit(0).cast("long"), lambda total, pair: total + pair["n"]))
        .select("class", "company", F.explode(F.slice("pairs", F.lit(1), F.col("places"))).alias("pair"))
        .select("pair.value", "class", "company")
    )


def _with_one(postings: DataFrame, round_: int) -> DataFrame:
    """Pairs of every class with one member of each list it is in."""
    key = ["value"]
    # The most central one first, then any, in case that the list holds several groups.
    # Lists of the same classes choose the same one.
    order = F.struct("company", "class") if round_ == 0 else F.xxhash64("class", F.lit(round_))
    one = postings.groupBy(*key).agg(F.max_by("class", order).alias("one"))
    one = one.join(postings.select(*key, F.col("class").alias("one"), F.col("component").alias("its")), [*key, "one"])
    return (
        postings.join(one.checkpoint(), key)
        .where("component <> its")
        .select(F.col("class").alias("a"), F.col("one").alias("b"), "its")
    )


def _joined(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Let each class (a) of the links take over the component (its) of a class that it is linked with.

    Equal components are thereby surely connected; different ones may be, too, which costs
    comparisons but no links.
    """
    taken = links.groupBy(F.col("a").alias("class")).agg(F.min("its").alias("taken"))
    return postings.join(taken.checkpoint(), "class", "left").withColumn(
        "component", F.coalesce("taken", "component")
    ).drop("taken")


def _apart(postings: DataFrame) -> DataFrame:
    """The lists whose classes aren't yet all in one component."""
    key = ["value"]
    split = postings.groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return postings.join(split.where("low < high").select(*key).checkpoint(), key)


def _may_be_similar(a_size: str, b_size: str, a_sketch: str, b_sketch: str, percent: int) -> Column:
    """False only for sets that are less similar than asked, by their sizes and sketches."""
    bits = sum(
        (F.bit_count(F.get(a_sketch, F.lit(i)).bitwiseXOR(F.get(b_sketch, F.lit(i)))) for i in range(_SKETCH)),
        F.lit(0),
    )
    return (100 * F.least(a_size, b_size) >= percent * F.greatest(a_size, b_size)) & (
        (100 + percent) * bits <= (100 - percent) * (F.col(a_size) + F.col(b_size))
    )


def _still_apart(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a list but no component, except for those that can't be similar.

    One of the two is always outside the list's largest component, so only such
    classes are joined with the list.
    """
    key = ["value"]
    sizes = postings.groupBy(*key, "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy(*key).agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    others = postings.join(largest, key).where("component <> largest").select(
        *key,
        F.col("class").alias("other"),
        F.col("component").alias("its"),
        "largest",
        F.col("n_shingles").alias("other_size"),
        F.col("sketch").alias("other_sketch"),
    )
    return (
        postings.join(others, key)
        .where("component <> its and (component = largest or class < other)")
        .where(_may_be_similar("n_shingles", "other_size", "sketch", "other_sketch", percent))
        .select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b"), F.lit(None).cast("long").alias("its"))
    )


def _labelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each class's component, which is itself while it has no link."""
    found = groups.select(F.col("node").alias("class"), F.col("component").alias("found"))
    return rows.join(found, "class", "left").withColumn("component", F.coalesce("found", "class")).drop("found")


def _confirmed(
    pairs: DataFrame, classes: DataFrame, texts: DataFrame, threshold: int, percent: int, shingle: int
) -> DataFrame:
    """The pairs (a, b, its) that are as similar as asked."""
    # Seven bits of each coordinate never hide an agreement, and are lighter to move.
    few_bits = F.transform("signature", lambda x: x.bitwiseAND(127).cast("byte"))
    for side in ("a", "b"):
        pairs = pairs.join(
            classes.select(
                F.col("class").alias(side),
                few_bits.alias(f"{side}_signature"),
                F.col("n_shingles").alias(f"{side}_size"),
                F.col("sketch").alias(f"{side}_sketch"),
            ),
            side,
        )
    collisions = F.size(F.filter(F.zip_with("a_signature", "b_signature", lambda x, y: x == y), lambda x: x))
    pairs = (
        pairs.where(_may_be_similar("a_size", "b_size", "a_sketch", "b_sketch", percent))
        .where(collisions >= threshold)
        .select("a", "b", "its")
    )
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("class").alias(side), F.col("text").alias(f"{side}_text")), side)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["a_text"], batch["b_text"]):
                a, b = _shingle_sets([left.as_py(), right.as_py()], shingle)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b", "its"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(similar, "a long, b long, its long")
