"""A flat neighbour graph over unit vectors, built and searched in blocks with numpy.

Every vector has a short list of neighbours, chosen by robust pruning: the nearest candidate
stays, and candidates that are much nearer to it than to the vector go, so that what is left
points in different directions.  A few links to vectors anywhere lead out of large groups of
similar ones, whose links otherwise all stay within the group.  Searches for many vectors walk the graph side by side.
"""

from __future__ import annotations

import numpy as np

DEGREE = 12
FAR = 4
# A neighbour replaces candidates that are this much nearer to it, in squared distance.
SLACK = 2.0
BEAM = 16
STARTS = 16
_STEPS_AT_ONCE = 4
# Pairs whose vectors are compared at a time.
_BLOCK = 1 << 16


def medoids(vectors: np.ndarray) -> list[int]:
    """The vectors that are nearest to the middle of all and of each of ``STARTS`` parts.

    Parts are runs of vectors, so that a large group of similar ones has a start of its own.
    """
    parts = [slice(None), *(slice(*ends) for ends in _parts(len(vectors)))]
    return sorted({(part.start or 0) + int(np.argmax(vectors[part] @ vectors[part].mean(axis=0))) for part in parts})


def _parts(n: int) -> list[tuple[int, int]]:
    cuts = np.linspace(0, n, min(STARTS, n) + 1).astype(int).tolist()
    return list(zip(cuts[:-1], cuts[1:]))


def build(vectors: np.ndarray, seed: int = 1) -> np.ndarray:
    """The neighbours of each vector, -1 where it has fewer than the most.

    Vectors are added in batches that double the graph.  Each finds its candidates by
    searching what is there; its neighbours then take it as a candidate of their own.
    """
    n = len(vectors)
    graph = np.full((n, DEGREE + FAR), -1, np.int32)
    starts, random = medoids(vectors), np.random.RandomState(seed)
    order = random.permutation(n)
    order = np.concatenate([starts, order[~np.isin(order, starts)]]).astype(np.int32)
    first = order[: len(starts)]
    graph[first, :DEGREE] = prune(vectors, first, np.tile(first, (len(first), 1)))
    done = len(starts)
    while done < n:
        batch = order[done : done + max(done, 32)]
        # The first few see each other; later batches find their like in the graph.
        candidates = search(vectors[batch], vectors, graph, starts)
        mates = batch[(np.arange(len(batch))[:, None] + np.arange(1, 5)) % len(batch)]
        candidates = np.concatenate([candidates, np.where(mates == batch[:, None], -1, mates)], axis=1)
        graph[batch, :DEGREE] = prune(vectors, batch, candidates)
        graph[batch, DEGREE:] = order[random.randint(0, done, (len(batch), FAR))]
        owners, added = np.repeat(batch, DEGREE), graph[batch, :DEGREE].ravel()
        _take_back(vectors, graph, added[added >= 0], owners[added >= 0])
        done += len(batch)
    graph[:, DEGREE:] = random.randint(0, n, (n, FAR))
    return graph


def _take_back(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, new: np.ndarray) -> None:
    """Offer each of ``nodes`` the vector in ``new`` that chose it; of many, the nearest ones."""
    likeness = _products(vectors, nodes, vectors, new)
    by_node = np.lexsort((-likeness, nodes))
    nodes, new = nodes[by_node], new[by_node]
    found, first = np.unique(nodes, return_index=True)
    rank = np.arange(len(nodes)) - np.repeat(first, np.diff([*first, len(nodes)]))
    offered = np.full((len(found), 2 * DEGREE), -1, np.int32)
    near = rank < 2 * DEGREE
    offered[np.searchsorted(found, nodes[near]), rank[near]] = new[near]
    graph[found, :DEGREE] = prune(vectors, found, np.concatenate([graph[found, :DEGREE], offered], axis=1))


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The neighbours that robust pruning leaves each node, of its candidates (-1: none)."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    theirs = vectors[candidates]
    distance = np.where(candidates >= 0, 2 - 2 * np.einsum("nd,ncd->nc", vectors[nodes], theirs), np.inf)
    kept, rows = np.full((len(nodes), DEGREE), -1, np.int32), np.arange(len(nodes))
    alive = distance.copy()
    for place in range(DEGREE):
        best = np.argmin(alive, axis=1)
        left = np.isfinite(alive[rows, best])
        if not left.any():
            break
        kept[left, place] = candidates[rows, best][left]
        between = 2 - 2 * np.einsum("nd,ncd->nc", theirs[rows, best], theirs)
        alive[SLACK * between <= distance] = np.inf
        alive[rows, best] = np.inf
    return kept


def search(
    queries: np.ndarray, vectors: np.ndarray, graph: np.ndarray, starts: list[int], beam: int = BEAM
) -> np.ndarray:
    """The ``beam`` vectors most like each query that a greedy walk from ``starts`` finds.

    Returns their places, best first, and -1 where fewer were found.
    """
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, starts] = True
    found = np.full((n, max(beam, len(starts))), -1, np.int32)
    likeness = np.full(found.shape, -np.inf, vectors.dtype)
    found[:, : len(starts)] = starts
    likeness[:, : len(starts)] = queries @ vectors[starts].T
    walked = np.zeros(found.shape, bool)
    active = np.arange(n)
    while len(active):
        open_ = ~walked[active] & (found[active] >= 0)
        # The best places not walked from yet.
        steps = np.argsort(~open_, axis=1, kind="stable")[:, :_STEPS_AT_ONCE]
        which = np.take_along_axis(open_, steps, 1)
        walked[active[:, None], steps] = True
        nodes = np.where(which, found[active[:, None], steps], -1)
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = (near >= 0) & ~seen[active[:, None], near]
        query, column = np.nonzero(new)
        seen[active[query], near[query, column]] = True
        score = np.full(near.shape, -np.inf, vectors.dtype)
        score[query, column] = _products(queries, active[query], vectors, near[query, column])
        near = np.where(new, near, -1)
        all_ids = np.concatenate([found[active], near], axis=1)
        all_scores = np.concatenate([likeness[active], score], axis=1)
        all_walked = np.concatenate([walked[active], np.zeros(near.shape, bool)], axis=1)
        best = np.argsort(-all_scores, axis=1, kind="stable")[:, : found.shape[1]]
        found[active] = np.take_along_axis(all_ids, best, 1)
        likeness[active] = np.take_along_axis(all_scores, best, 1)
        walked[active] = np.take_along_axis(all_walked, best, 1)
        active = active[(~walked[active] & (found[active] >= 0)).any(axis=1)]
    return found


def within(
    queries: np.ndarray,
    vectors: np.ndarray,
    graph: np.ndarray,
    starts: list[int],
    least: float,
    places: np.ndarray | None = None,
    beam: int = BEAM,
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a product of ``least`` or more.

    A greedy search finds the first ones.  From every vector in range, the search goes on to
    its neighbours and to those that have it as a neighbour, until none of them is in range.  ``places`` says where the queries
    themselves are in the graph; each is then in its own range.
    """
    found = search(queries, vectors, graph, starts, beam)
    seen = np.zeros((len(queries), len(vectors)), bool)
    query, column = np.nonzero(found >= 0)
    seen[query, found[query, column]] = True
    if places is not None:
        seen[np.arange(len(queries)), places] = True
    query, vector = np.nonzero(seen)
    near = np.zeros(seen.shape, bool)
    first, others = _both_ways(graph)
    while len(query):
        good = _products(queries, query, vectors, vector) >= least
        query, vector = query[good], vector[good]
        near[query, vector] = True
        following = np.zeros(seen.shape, bool)
        for start in range(0, len(query), _BLOCK):
            q, v = query[start : start + _BLOCK], vector[start : start + _BLOCK]
            counts = first[v + 1] - first[v]
            before = np.cumsum(counts) - counts
            which = np.arange(counts.sum()) + np.repeat(first[v] - before, counts)
            following[np.repeat(q, counts), others[which]] = True
        following &= ~seen
        seen |= following
        query, vector = np.nonzero(following)
    return np.nonzero(near)


def _both_ways(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, where its neighbours in either direction begin in the second array."""
    node, place = np.nonzero(graph >= 0)
    other = graph[node, place]
    a, b = np.append(node, other), np.append(other, node)
    return np.concatenate([[0], np.cumsum(np.bincount(a, minlength=len(graph)))]), b[np.argsort(a, kind="stable")]


def _products(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The product of ``a[i]`` and ``b[j]`` for each pair of places."""
    out = np.empty(len(i), np.result_type(a, b))
    for start in range(0, len(i), _BLOCK):
        part = slice(start, start + _BLOCK)
        out[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]])
    return out
