"""Connected components against a search from every node."""

from __future__ import annotations

import random

from fxledger.llm.components import components


def expected(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def test_components_of_links_in_any_order(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, i) for i in range(2000, 2300)]
    loose = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links = chain + star + loose
    links = [pair if rng.random() < 0.5 else pair[::-1] for pair in links + links[:50]]
    rng.shuffle(links)
    want = {node: root for node, root in expected(links).items()}
    want = {n: r for n, r in want.items() if any(n in pair and pair[0] != pair[1] for pair in links)}
    for parts in (1, 64):
        rows = components(spark.createDataFrame(links, "a long, b long").repartition(parts)).collect()
        assert len(rows) == len(want)
        assert {r["node"]: r["component"] for r in rows} == want


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
