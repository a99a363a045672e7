"""Connected components of links, by joins and grouped minima.

The links of a node are never gathered in one place, so a node may have any
number of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Every task first replaces its own links by stars around the smallest node of each group.
    Then two steps alternate until only stars are left in all: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.
    """
    links = _stars(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b"))
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        links = _to_smallest(both, "a", "b").where("a > b")
        links = _stars(_to_smallest(links, "a", "b").where("a > b"))
    roots = F.explode(F.array(F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), "b")))
    return links.select(roots.alias("end")).select("end.node", F.col("end.b").alias("component")).distinct()


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the smallest that the links between ``a`` and ``b`` lead to."""
    root = np.arange(n)
    while True:
        smaller = root.copy()
        np.minimum.at(smaller, a, root[b])
        np.minimum.at(smaller, b, root[a])
        # What a root has learned holds for all that point to it.
        np.minimum.at(smaller, root, smaller)
        smaller = smaller[smaller]
        if (smaller == root).all():
            return root
        root = smaller


def _stars(links: DataFrame) -> DataFrame:
    """The same components, with the links of each task as stars around their smallest node."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = [np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches]
        if ends:
            nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
            a, b = places.reshape(-1, 2).T
            root = smallest_linked(a, b, len(nodes))
            others = root != np.arange(len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[others]), pa.array(nodes[root[others]])], ["a", "b"])

    # Few tasks with many links each join more of them; there still is work for every core.
    few = links.coalesce(2 * links.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(joined, "a long, b long").checkpoint()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is linked to one smaller node, or only to larger ones."""
    smaller, larger = F.struct(F.col("a").alias("node"), "b"), F.struct(F.col("b").alias("node"), F.lit(None).cast("long").alias("b"))
    ends = links.select(F.explode(F.array(smaller, larger)).alias("end")).select("end.*")
    per_node = ends.groupBy("node").agg(
        F.min("b").alias("low"), F.max("b").alias("high"), F.count("*").alias("n"), F.count("b").alias("down")
    )
    return per_node.where("low < high or (down > 0 and down < n)").isEmpty()


def _to_smallest(links: DataFrame, node: str, neighbour: str) -> DataFrame:
    """Link each neighbour, and the node itself, to the smallest of them all."""
    smallest = links.groupBy(node).agg(F.least(node, F.min(neighbour)).alias("smallest"))
    linked = links.join(smallest, node).select(F.col(neighbour).alias("a"), F.col("smallest").alias("b"))
    return linked.union(smallest.select(F.col(node).alias("a"), F.col("smallest").alias("b")))
