"""Groups of near-equal embeddings, found through a robust-pruned neighbour graph.

Vectors are compared only within their label.  A label that is too large for one task is cut
into cells around centres, and each vector belongs to its nearest cells, so that cells
overlap.  Cells that are still too large are dealt into parts, and each two parts meet in a
task.  The work goes in two steps over the same tasks:

1. every part of a cell gets a neighbour graph of its own;
2. the neighbour lists that a vector has from all its cells are joined.  On the joined graph,
   every vector searches from the medoids and widens its search while it finds vectors in range.

Every link is confirmed by its cosine in double precision.  Tasks report how many links a
vector has, and one link that leads to its group, never all pairs.

A search in a graph can miss links.  So a sample of vectors is compared with all others, and
the search is repeated with wider settings while it finds too few of their links.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm import vector_graph
from fxledger.llm.components import components, smallest_linked
from fxledger.operators.joins import SizedSide

log = logging.getLogger(__name__)

# Numbers that a sample or the centres hold at most; the driver and every task keep them.
MAX_NUMBERS = 1 << 21
# Vectors whose links are counted by comparing them with all others.
AUDITED = 512
# Share of these links that the search has to find.
LEAST_RECALL = 0.95
_ATTEMPTS = 3

_GROUP = ["label", "dims", "cell", "low", "high"]


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, shard: int = 2048, overlap: int = 2
) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other columns are
    ignored.  Vectors of one label whose cosine is at least ``min_cosine`` are linked.
    Vectors without id or label, of other lengths, all zero, or with null or infinite numbers
    link with nothing.  ``n_links`` counts the linked rows, ``component_id`` is the smallest
    vec_id that links lead to, and ``kept`` marks that vector.  A graph is built for about
    ``shard`` vectors at a time, and each vector is in ``overlap`` cells of a large label.
    """
    rows = _classified(vectors).select("vec_id", "label", "embedding", "class", "copies")
    distinct = rows.where(F.col("vec_id") == F.col("class")).select(
        "class", "copies", "label", F.size("embedding").alias("dims"), "embedding"
    )
    beam = vector_graph.BEAM
    for attempt in range(_ATTEMPTS):
        found = _links(distinct, min_cosine, shard, overlap, beam).checkpoint()
        per_class = found.groupBy("class").agg(F.sum("n_links").alias("n_links"))
        recall = measured_recall(distinct, per_class, min_cosine)
        log.info("share of links found: %.3f", recall)
        if recall >= LEAST_RECALL:
            break
        beam, overlap = 2 * beam, overlap + 1
    else:
        log.warning("the last search still found %.3f of the links of the sample", recall)
    groups = components(found.where("class <> root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    result = per_class.join(groups.withColumnRenamed("node", "class"), "class", "left")
    component = F.coalesce("component", "class", "vec_id")
    return rows.select("vec_id", "class", "copies").join(result, "class", "left").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _classified(vectors: DataFrame) -> DataFrame:
    """Add ``class``, the smallest vec_id with this very vector and label, and how many rows have them.

    Both are null for vectors that can't be linked.
    """
    number = F.col("embedding")
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    key = F.struct(
        F.col("label").cast("string"), F.size(number), F.xxhash64(number), F.xxhash64(F.lit(1), number)
    )
    keyed = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        "embedding",
        F.when(F.coalesce(sound, F.lit(False)), key).alias("key"),
    )
    copies = keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    return keyed.join(SizedSide.of(copies).side(), "key", "left").select(
        "vec_id",
        "label",
        "embedding",
        F.when(F.col("key").isNotNull(), F.coalesce("first", "vec_id")).alias("class"),
        F.when(F.col("key").isNotNull(), F.coalesce("n", F.lit(1))).alias("copies"),
    )


def _unit(embedding: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    if isinstance(embedding, pa.ChunkedArray):
        embedding = embedding.combine_chunks()
    flat = embedding.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    # Very large or small numbers would overflow in the squares.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True) if len(flat) else flat
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


# --- cells -------------------------------------------------------------------


def _centres(distinct: DataFrame, shard: int, overlap: int) -> dict[tuple[str, int], np.ndarray]:
    """Vectors far from each other for every label that needs several cells, from a bounded sample."""
    sizes = distinct.groupBy("label", "dims").count().where(F.col("count") > shard)
    large = {(r["label"], r["dims"]): r["count"] for r in sizes.orderBy(F.desc("count"), "label").limit(4096).collect()}
    if not large:
        return {}
    share = min(1.0, MAX_NUMBERS / sum(n * dims for (_, dims), n in large.items()))
    chosen = F.pmod(F.xxhash64("class", F.lit("centre")), F.lit(1 << 30)) < int(share * (1 << 30))
    several = distinct.sparkSession.createDataFrame(list(large), "label string, dims int")
    sample = distinct.where(chosen).join(F.broadcast(several), ["label", "dims"]).select("label", "dims", "embedding")
    by_label: dict = {}
    for row in sample.collect():
        by_label.setdefault((row["label"], row["dims"]), []).append(row["embedding"])
    centres = {}
    for (label, dims), found in by_label.items():
        unit = _unit(pa.array(found), dims)
        wanted = -(-large[label, dims] * overlap // shard)
        # Each centre is the vector least like those before it, so near copies share one.
        most = unit @ unit[0]
        places = [0]
        while len(places) < min(wanted, len(unit)) and most.min() < 0.7:
            places.append(int(np.argmin(most)))
            most = np.maximum(most, unit @ unit[places[-1]])
        centres[label, dims] = unit[places]
    return centres


def _with_cells(distinct: DataFrame, shard: int, overlap: int) -> DataFrame:
    """Every vector once for each task it takes part in."""
    centres = _centres(distinct, shard, overlap)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells: list[list[int]] = []
            for label, dims, embedding in zip(*(batch[c] for c in ("label", "dims", "embedding"))):
                middle = centres.get((label.as_py(), dims.as_py()))
                if middle is None:
                    cells.append([0])
                else:
                    likeness = middle @ np.asarray(embedding.values, np.float64)
                    cells.append(np.sort(np.argsort(-likeness)[:overlap]).tolist())
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInArrow(nearest, f"{schema}, cells array<int>") if centres else distinct.withColumn(
        "cells", F.array(F.lit(0))
    )
    in_cells = placed.withColumn("cell", F.explode("cells"))
    cell = ["label", "dims", "cell"]
    sizes = in_cells.groupBy(*cell).count().where(F.col("count") > shard)
    parts = sizes.select(*cell, F.ceil(F.col("count") / shard).cast("int").alias("parts"))
    dealt = in_cells.join(SizedSide.of(parts).side(), cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        *cell,
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        "part", "class", "copies", "embedding", "cells",
    )


# --- graphs and searches -----------------------------------------------------


def _links(distinct: DataFrame, min_cosine: float, shard: int, overlap: int, beam: int) -> DataFrame:
    """(class, n_links, root): links found in each task, and the smallest class they lead to there."""
    members = _with_cells(distinct, shard, overlap)

    def neighbours(key: tuple, table: pa.Table) -> pa.Table:
        label, dims, cell, low, high = (k.as_py() for k in key)
        # Parts that meet others already have their own graph.
        ids, first = np.unique(table["class"].to_numpy(), return_index=True)
        if low != high:
            ids, first = ids[:0], first[:0]
        graph = vector_graph.build(_unit(table["embedding"].take(first), dims)) if len(ids) else np.empty((0, 1), int)
        near = [ids[row[row >= 0]] for row in graph[:, : vector_graph.DEGREE]]
        fixed = {"label": label, "dims": dims}
        return pa.table(
            {name: pa.array([value] * len(ids), pa.string() if name == "label" else pa.int32()) for name, value in fixed.items()}
            | {"class": pa.array(ids, pa.int64()), "near": pa.array(near, pa.list_(pa.int64()))}
        )

    lists = members.groupBy(*_GROUP).applyInArrow(neighbours, "label string, dims int, class long, near array<long>")
    joined = lists.groupBy("class").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    lists_of = [f"list_{c}" for c in _GROUP]
    where = members.select(*[F.col(c).alias(f"list_{c}") for c in _GROUP], F.col("class").alias("id"))
    joined = where.join(joined.withColumnRenamed("class", "id"), "id")

    def search(key: tuple, table: pa.Table, near: pa.Table) -> pa.Table:
        return _searched(key[1].as_py(), key[2].as_py(), key[3].as_py() != key[4].as_py(), table, near, min_cosine, beam)

    return (
        members.groupBy(*_GROUP)
        .cogroup(joined.groupBy(*lists_of))
        .applyInArrow(search, "class long, n_links long, root long")
    )


def _searched(
    dims: int, cell: int, between_parts: bool, table: pa.Table, near: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    ids, first = np.unique(table["class"].to_numpy(), return_index=True)
    table = table.take(first)
    unit = _unit(table["embedding"], dims)
    graph = _local_graph(ids, near)
    query, vector = vector_graph.within(
        unit, unit, graph, vector_graph.medoids(unit), min_cosine, np.arange(len(ids)), beam
    )
    # A link found from one end counts at both.
    linked = np.zeros((len(ids), len(ids)), bool)
    linked[query, vector] = linked[vector, query] = True
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    # Two vectors may meet in several cells and tasks; the first cell of both counts the link.
    own = np.ones(len(a), bool)
    if between_parts:
        part = table["part"].to_numpy()
        own &= part[a] != part[b]
    cells = table["cells"].to_pylist()
    earlier = np.full((len(ids), max(map(len, cells), default=1)), -1)
    for row, theirs in enumerate(cells):
        before = [c for c in theirs if c < cell]
        earlier[row, : len(before)] = before
    for place in range(earlier.shape[1]):
        own &= ~((earlier[a, place] >= 0)[:, None] & (earlier[a, place][:, None] == earlier[b])).any(axis=1)
    a, b = a[own], b[own]
    n_links = np.bincount(a, weights=table["copies"].to_numpy()[b], minlength=len(ids)).astype(np.int64)
    root = smallest_linked(a, b, len(ids))
    some = n_links > 0
    return pa.table({"class": ids[some], "n_links": n_links[some], "root": ids[root[some]]})


def _local_graph(ids: np.ndarray, near: pa.Table) -> np.ndarray:
    """The joined neighbour lists as places in ``ids``, and links to vectors anywhere."""
    lists = near["near"].combine_chunks()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.searchsorted(ids, near["id"].to_numpy()), counts)
    others = lists.flatten().to_numpy(zero_copy_only=False)
    place = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    here = ids[place] == others
    owner, place = owner[here], place[here]
    in_order = np.argsort(owner, kind="stable")
    owner, place = owner[in_order], place[in_order]
    counts = np.bincount(owner, minlength=len(ids))
    graph = np.full((len(ids), counts.max(initial=0) + vector_graph.FAR), -1, np.int32)
    graph[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
    graph[:, -vector_graph.FAR :] = np.random.RandomState(2).randint(0, len(ids), (len(ids), vector_graph.FAR))
    return graph


# --- recall --------------------------------------------------------------------


def measured_recall(distinct: DataFrame, found: DataFrame, min_cosine: float) -> float:
    """The share of the links of ``AUDITED`` vectors that was found; 1 if they have none."""
    total, widest = distinct.agg(F.count("*"), F.max("dims")).first()
    if not total:
        return 1.0
    audited = min(AUDITED, MAX_NUMBERS // widest + 1)
    chosen = F.pmod(F.xxhash64("class", F.lit("audit")), F.lit(1 << 30)) < int(min(1.0, audited / total) * (1 << 30))
    sample = distinct.where(chosen).select("class", "label", "dims", "embedding").collect()
    groups: dict = {}
    for row in sample:
        groups.setdefault((row["label"], row["dims"]), []).append((row["class"], row["embedding"]))
    queries = {
        key: (np.array([c for c, _ in rows]), _unit(pa.array([e for _, e in rows]), key[1])) for key, rows in groups.items()
    }

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {key: np.zeros(len(ids), np.int64) for key, (ids, _) in queries.items()}
        for batch in batches:
            labels, dims = np.array(batch["label"].to_pylist(), object), batch["dims"].to_numpy()
            for key, (ids, unit) in queries.items():
                rows = np.flatnonzero((labels == key[0]) & (dims == key[1]))
                if len(rows):
                    same = _unit(batch["embedding"].take(pa.array(rows)), key[1]) @ unit.T >= min_cosine
                    same &= batch["class"].to_numpy()[rows][:, None] != ids
                    counts[key] += batch["copies"].to_numpy()[rows] @ same
        for key, (ids, _) in queries.items():
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[key])], ["class", "links"])

    true = distinct.mapInArrow(compared, "class long, links long").groupBy("class").agg(F.sum("links").alias("links"))
    both = F.broadcast(true.where("links > 0")).join(found, "class", "left")
    links, hits = both.agg(F.sum("links"), F.sum(F.least("links", F.coalesce("n_links", F.lit(0))))).first()
    return hits / links if links else 1.0
