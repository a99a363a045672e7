"""The prefix trie against one that lists every beginning.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from fxledger.llm.prefix_trie import Direct, Few, Indexed, RadixTree, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, name string"


@pytest.fixture(params=["true", "false"])
def tasks(request, spark):
    """Few tasks, and as many as there are shuffle partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def expected(conversations: dict[int, tuple]) -> Counter:
    members, children = defaultdict(list), Counter()
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += children[path] == 0
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    rows = Counter()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[ids[0], len(path), parent, len(ids), children[path], leaves[path], saved[path], digest] += 1
    return rows


def found(spark, conversations: dict[int, tuple]) -> Counter:
    rows = [(c, i, role, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, 1, "x") for c in conversations]
    random.Random(1).shuffle(rows)
    return Counter(tuple(row) for row in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect())


def test_shared_beginnings(spark, tasks):
    rng = random.Random(5)
    says = [("user", "Hi"), ("assistant", "Hi"), ("user", ""), ("", "é😀"), ("user", "long " * 50_000)]
    conversations = {c: tuple(rng.choices(says, k=rng.randint(0, 5))) for c in range(-20, 280)}
    # A third of all conversations are the same, and many others go on from them.
    conversations |= {c: (says[0], says[1]) for c in range(1000, 1150)}
    assert found(spark, conversations) == expected(conversations)


def test_many_different_first_turns(spark, tasks):
    conversations = {c: (("user", f"{c}"), ("assistant", "Yes.")) for c in range(700)}
    assert found(spark, conversations) == expected(conversations)


def test_null_roles_and_texts_are_empty_and_equal_turns_stay(spark):
    rows = [(1, 0, None, "a", 0, ""), (1, 0, None, "a", 0, ""), (2, None, "", "a", 0, ""), (2, 5, "user", None, 0, "")]
    got = {(r["depth"], r["conv_id"]): r["n_convs"] for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(0, 1): 2, (1, 1): 2, (2, 1): 1, (2, 2): 1}


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_layouts_grow_with_their_children():
    tree, seen = RadixTree(), []
    for n, byte in enumerate(random.Random(2).sample(range(256), 256)):
        tree.ends(bytes([7, byte, 1])).add(n)
        layout = tree.root.layout.get(7).layout
        seen.append(type(layout) if layout else None)
        if layout:
            assert [b for b, _ in layout.items()] == sorted(b for b, _ in layout.items())
            assert len(list(layout.items())) == n + 1
    assert (seen[0], seen[15], seen[16], seen[47], seen[48], seen[255]) == (None, Few, Indexed, Indexed, Direct, Direct)
    assert tree.ends(bytes([7, byte, 1])).first == 255
    # A key that ends on another one's path divides it.
    tree.ends(b"\x07").add(999)
    assert tree.root.layout.get(7).ends.first == 999
