"""Near-equal vectors against a comparison of all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from fxledger.llm import vector_graph
from fxledger.llm.vector_dedup import measured_recall, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, class int, copies string"


def groups(n: int, sizes: list[int], noise: float, seed: int = 1, dims: int = 32) -> np.ndarray:
    """Random vectors, of which the first ones are slightly changed copies in groups of these sizes."""
    random = np.random.RandomState(seed)
    vectors, at = random.normal(size=(n, dims)), 0
    for size in sizes:
        vectors[at : at + size] = vectors[at] + noise * random.normal(size=(size, dims))
        at += size
    return vectors.astype(np.float32)


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """(n_links, component_id) of every vec_id by comparing all pairs."""
    found = {}
    for label in {row[2] for row in rows}:
        ids = np.array([row[0] for row in rows if row[2] == label])
        unit = np.array([row[1] for row in rows if row[2] == label], np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.98
        np.fill_diagonal(near, True)
        root = ids.copy()
        while True:
            smaller = np.where(near, root, ids.max()).min(axis=1)
            if (smaller == root).all():
                break
            root = smaller
        found |= {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v], label, 0, "x") for i, v, label in rows], SCHEMA)


@pytest.mark.parametrize("shard", [2048, 150])
def test_links_equal_those_of_all_pairs(spark, shard):
    vectors = groups(900, [300, 40, 2, 2, 5], noise=0.08)
    vectors[880:900] = vectors[400]
    labels = np.where(np.arange(900) % 9 == 0, 2, 1)
    rows = [(5000 - i, v, int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    want = expected(rows)
    got = {r["vec_id"]: r for r in near_vectors(frame(spark, rows), shard=shard).collect()}
    assert got.keys() == want.keys()
    assert sum(r["n_links"] for r in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert sum(got[i]["component_id"] != root for i, (_, root) in want.items()) <= 9


def test_odd_vectors_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    one = [1.0, 2.0]
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0, 2.0, 0.0]]
    rows = [(i, v, 1, 0, "") for i, v in enumerate(odd)]
    rows += [(10, one, 1, 0, ""), (11, one, 1, 0, ""), (12, [1e-30, 2e-30], 1, 0, ""), (13, one, None, 0, ""), (14, one, 2, 0, "")]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: (0, i, True) for i in (*range(7), 13, 14)} | {10: (2, 10, True), 11: (2, 10, False), 12: (2, 10, False)}


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_recall_counts_what_was_not_found(spark):
    rows = [(i, [1.0, i / 100], "1", 2, 1) for i in range(4)]
    vectors = spark.createDataFrame(rows, "class long, embedding array<double>, label string, dims int, copies long")
    found = spark.createDataFrame([(0, 3), (1, 3)], "class long, n_links long")
    assert measured_recall(vectors, found, 0.98) == 0.5


def test_pruned_neighbours_point_in_different_directions():
    angles = np.radians([0, 10, 11, 15])
    away = np.array([0, 1, 1, 0])
    unit = np.column_stack([np.cos(angles), away * np.sin(angles), (1 - away) * np.sin(angles)])
    kept = vector_graph.prune(unit, np.array([0]), np.array([[1, 2, 3, -1]]))
    assert kept[0, :3].tolist() == [1, 3, -1]
