"""Prefix trie of conversations: what they share from the first turn on.

Each turn has an id of fixed width: a hash of its role and text, then its length, both
big-endian.  A conversation's key is the ids of its turns, one after another, so equal
beginnings are equal bytes.

All keys are sorted over the cluster, and every task puts its own into an adaptive radix
tree.  A node branches on one byte, skips over bytes that all its keys share, and changes
its layout as it grows.  Bytes within an id mean nothing, so only depths at the end of a
turn become nodes of the result.

In sorted order, everything below a node lies side by side.  So a task knows all about its
nodes except for those that it shares with its neighbours: the common beginnings of the last
key of one task and the first of the next.  There is one such beginning for each two tasks.
These are put together on the driver, and no other node is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Bytes of a turn's id: 16 of its hash and 4 of its length in code points.
HASH_BYTES, LENGTH_BYTES = 16, 4
WIDTH = HASH_BYTES + LENGTH_BYTES

_NOTHING = hashlib.sha256(b"").hexdigest()

_COLUMNS = (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
)
_NODES = pa.schema(
    [(c, pa.int64()) for c in _COLUMNS[:-1]]
    + [("ends_sha256", pa.string()), ("length", pa.int64()), ("name", pa.binary()), ("parent_name", pa.binary())]
)
_SHARED_SCHEMA = "name binary, " + ", ".join(f"{c} long" for c in _COLUMNS[:-1])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken
    by turn number, nulls first, and equal numbers in an order of their ids.  A row without
    role and text is no turn, so that a conversation without turns can be stated; if only
    one of them is null, it counts as empty.  Columns:

    - ``conv_id``: the smallest conversation that begins so; ``depth``: the number of turns;
    - ``parent_conv_id``: ``conv_id`` of the beginning that is one turn shorter;
    - ``n_convs``: conversations that begin so; ``n_children``: beginnings one turn longer;
    - ``n_leaves``: beginnings without a longer one, here or below;
    - ``saved_tokens``: code points that needn't be stored or computed again if every
      beginning here or below is held once;
    - ``ends_sha256``: hash of the ids of conversations that end here, comma-separated.

    A conversation's key is one value of 20 bytes a turn.
    """
    keys = _keys(turns).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()
    names = _shared_names(keys)
    nodes = keys.mapInArrow(lambda batches: _task_nodes(batches, names), from_arrow_schema(_NODES)).checkpoint()
    parts = nodes.where("name is not null").collect()
    shared = turns.sparkSession.createDataFrame(_put_together(parts), _SHARED_SCHEMA)
    parents = shared.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("its_parent"))
    own = (
        nodes.where("name is null")
        .join(F.broadcast(parents), "parent_name", "left")
        .withColumn("parent_conv_id", F.coalesce("its_parent", "parent_conv_id"))
    )
    ends = shared.join(_ends_of_shared(keys, shared), "name", "left")
    ends = ends.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NOTHING)))
    return own.select(*_COLUMNS).union(ends.select(*_COLUMNS))


def _keys(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.to_json(F.struct(role.alias("role"), text.alias("text"))), 256), 1, 2 * HASH_BYTES)
    length = F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")
    is_turn = F.col("role").isNotNull() | F.col("text").isNotNull()
    turn = F.when(is_turn, F.struct(F.col("turn").cast("long").alias("turn"), F.concat(digest, length).alias("id")))
    in_order = F.array_sort(F.collect_list("turn"))
    return (
        turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.unhex(F.array_join(F.transform(in_order, lambda t: t["id"]), "")).alias("key"))
    )


# --- adaptive radix tree -----------------------------------------------------


class Few:
    """Up to 16 children: their bytes in order, and the children in the same order."""

    def __init__(self):
        self.bytes, self.children = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, child: Node) -> Layout:
        at = self.bytes.find(byte)
        if at >= 0:
            self.children[at] = child
        elif len(self.children) == 16:
            return _moved(self, Indexed()).put(byte, child)
        else:
            at = sum(b < byte for b in self.bytes)
            self.bytes.insert(at, byte)
            self.children.insert(at, child)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.children)


class Indexed:
    """Up to 48 children: a table of 256 places in the list of children."""

    def __init__(self):
        self.places, self.children = bytearray(b"\xff" * 256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.children[place] if place != 255 else None

    def put(self, byte: int, child: Node) -> Layout:
        if self.places[byte] != 255:
            self.children[self.places[byte]] = child
        elif len(self.children) == 48:
            return _moved(self, Direct()).put(byte, child)
        else:
            self.places[byte] = len(self.children)
            self.children.append(child)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.children[place]) for byte, place in enumerate(self.places) if place != 255)


class Direct:
    """Any number of children: one slot for each byte."""

    def __init__(self):
        self.slots: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, child: Node) -> Layout:
        self.slots[byte] = child
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, child) for byte, child in enumerate(self.slots) if child is not None)


Layout = Few | Indexed | Direct


def _moved(old: Layout, new: Layout) -> Layout:
    for byte, child in old.items():
        new.put(byte, child)
    return new


class Ends:
    """The conversations that end at a node, added by ascending id."""

    __slots__ = ("first", "count", "digest")

    def __init__(self):
        self.first, self.count, self.digest = None, 0, hashlib.sha256()

    def add(self, conv_id: int | None) -> None:
        if self.count == 0:
            self.first = conv_id
        self.digest.update(f"{',' if self.count else ''}{conv_id}".encode())
        self.count += 1


class Node:
    """A point of the tree: the bytes that lead to it from its parent, and what follows."""

    __slots__ = ("path", "ends", "layout")

    def __init__(self, path: bytes):
        self.path, self.ends, self.layout = path, None, None

    def put(self, byte: int, child: Node) -> None:
        self.layout = (self.layout or Few()).put(byte, child)


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def ends(self, key: bytes) -> Ends:
        """Where conversations with this key are counted."""
        node, at = self.root, 0
        while at < len(key):
            child = node.layout.get(key[at]) if node.layout else None
            if child is None:
                child = Node(key[at:])
                node.put(key[at], child)
            elif not key.startswith(child.path, at):
                # Divide the path where the key leaves it.
                same = _common(child.path, key[at : at + len(child.path)])
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.put(child.path[0], child)
                node.put(key[at], upper)
                child = upper
            node, at = child, at + len(child.path)
        if node.ends is None:
            node.ends = Ends()
        return node.ends


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common from the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


# --- what a task knows -------------------------------------------------------


class Beginning:
    """A node of the result: what one turn adds to the beginning that is its parent."""

    __slots__ = ("parent", "depth", "length", "name", "first", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, parent: Beginning | None, length: int):
        self.parent, self.length = parent, length
        self.depth = parent.depth + 1 if parent else 0
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        # ``name`` is the hash of a beginning that other tasks may have too, else None.
        self.name = self.first = self.ends = None

    def count(self, first: int | None, n_convs: int) -> None:
        if self.n_convs == 0 or _null_first(first) < _null_first(self.first):
            self.first = first
        self.n_convs += n_convs

    def close(self) -> None:
        """Add this node to the sums below it, once everything below is counted."""
        self.n_leaves += self.n_children == 0
        self.saved += (self.n_convs - 1) * self.length

    def report(self, parent: Beginning) -> None:
        parent.n_children += 1
        parent.n_leaves += self.n_leaves
        parent.saved += self.saved


def _null_first(conv_id: int | None) -> tuple[bool, int]:
    return (conv_id is not None, conv_id or 0)


def beginnings(tree: RadixTree, shared: frozenset[bytes]) -> list[Beginning]:
    """The nodes at the ends of turns, parents first, with the sums of what is below them.

    Sums of a shared node leave out itself and the shared nodes below it.
    """
    root = Beginning(None, 0)
    root.name = hashlib.sha256()
    found, todo = [root], [(tree.root, b"", root)]
    while todo:
        node, unfinished, parent = todo.pop()
        path = unfinished + node.path
        whole = len(path) - len(path) % WIDTH
        for at in range(0, whole, WIDTH):
            turn = path[at : at + WIDTH]
            below = Beginning(parent, int.from_bytes(turn[HASH_BYTES:], "big"))
            if parent.name:
                name = parent.name.copy()
                name.update(turn)
                below.name = name if name.digest() in shared else None
            found.append(below)
            parent = below
        if node.ends:
            parent.ends = node.ends
            parent.count(node.ends.first, node.ends.count)
        if node.layout:
            todo.extend((child, path[whole:], parent) for _, child in node.layout.items())
    for node in reversed(found):
        if not node.name:
            node.close()
        if node.parent:
            node.parent.count(node.first, node.n_convs)
            if not node.name:
                node.report(node.parent)
    return found


def _task_nodes(batches: Iterator[pa.RecordBatch], shared: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    tree, last_key, ends = RadixTree(), None, None
    for batch in batches:
        for conv_id, key in zip(batch["conv_id"].to_pylist(), batch["key"].to_pylist()):
            if key != last_key:
                last_key, ends = key, tree.ends(key)
            ends.add(conv_id)
    found = beginnings(tree, shared) if ends else []
    for start in range(0, len(found), 1 << 14):
        rows = [
            {
                "conv_id": node.first,
                "depth": node.depth,
                "parent_conv_id": node.parent.first if node.parent else None,
                "n_convs": node.n_convs,
                "n_children": node.n_children,
                "n_leaves": node.n_leaves,
                "saved_tokens": node.saved,
                "ends_sha256": node.ends.digest.hexdigest() if node.ends else _NOTHING,
                "length": node.length,
                "name": node.name.digest() if node.name else None,
                "parent_name": node.parent.name.digest() if node.parent and node.parent.name else None,
            }
            for node in found[start : start + (1 << 14)]
        ]
        yield pa.RecordBatch.from_pylist(rows, _NODES)


# --- what tasks share --------------------------------------------------------


def _shared_names(keys: DataFrame) -> frozenset[bytes]:
    """Hashes of the beginnings that the last key of a task and the first of the next have in common."""
    ends = keys.groupBy(F.spark_partition_id().alias("task")).agg(F.min("key").alias("low"), F.max("key").alias("high"))
    tasks = sorted(ends.collect(), key=lambda row: row["task"])
    names = {hashlib.sha256().digest()}
    for before, behind in zip(tasks, tasks[1:]):
        key, name = bytes(before["high"]), hashlib.sha256()
        for at in range(0, _common(key, bytes(behind["low"])) // WIDTH * WIDTH, WIDTH):
            name.update(key[at : at + WIDTH])
            names.add(name.digest())
    return frozenset(names)


def _put_together(parts: list[Row]) -> list[tuple]:
    """(name, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens) of shared nodes."""
    nodes: dict[bytes, Beginning] = {}
    for part in sorted(parts, key=lambda row: row["depth"]):
        name, above = bytes(part["name"]), part["parent_name"]
        node = nodes.setdefault(name, Beginning(nodes[bytes(above)] if above is not None else None, part["length"]))
        node.count(part["conv_id"], part["n_convs"])
        node.n_children += part["n_children"]
        node.n_leaves += part["n_leaves"]
        node.saved += part["saved_tokens"]
    # Parents were added before their children.
    for node in reversed(nodes.values()):
        node.close()
        if node.parent:
            node.report(node.parent)
    return [
        (name, n.first, n.depth, n.parent.first if n.parent else None, n.n_convs, n.n_children, n.n_leaves, n.saved)
        for name, n in nodes.items()
    ]


def _ends_of_shared(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """(name, ends_sha256): a hash takes its ids in order, so one task reads those of a node."""
    named = keys.select(F.unhex(F.sha2("key", 256)).alias("name"), "conv_id")
    ending = named.join(F.broadcast(shared.select("name")), "name", "left_semi")
    in_order = ending.repartition("name").sortWithinPartitions("name", "conv_id")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["name"].to_pylist(), batch["conv_id"].to_pylist()))
        for name, ids in groupby(rows, key=lambda row: row[0]):
            ends = Ends()
            for _, conv_id in ids:
                ends.add(conv_id)
            yield pa.RecordBatch.from_pylist([{"name": name, "ends_sha256": ends.digest.hexdigest()}])

    return in_order.mapInArrow(digests, "name binary, ends_sha256 string")
