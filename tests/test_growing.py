"""Stores that only grow: what readers see before, during and after a compaction."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fxledger import queries
from fxledger.plans.growing import GrowingStore
from fxledger.schema import struct_of

SCHEMA = struct_of([("name", T.StringType()), ("sent", T.LongType()), ("line", T.StringType())])


def rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def store(spark, scratch):
    """Made-up deliveries of two files, the newest of one before its older ones, and one twice."""
    found = GrowingStore(scratch, SCHEMA, key="name", version="sent")
    for part in ([("a", 2, "new"), ("a", 2, "more")], [("a", None, "first")], [("b", None, "only"), (None, 1, "x")], [("a", 2, "new"), ("a", 2, "more")]):
        found.append(spark.createDataFrame(part, SCHEMA))
    return found


CURRENT = sorted([("a", 2, "new"), ("a", 2, "more"), ("b", None, "only"), (None, 1, "x")], key=str)


def test_compaction_leaves_what_readers_see(spark, store):
    assert rows(store.read(spark)) == CURRENT
    assert store.stored(spark).count() == 7
    reader = store.read(spark)
    for _ in range(2):
        store.compact(spark)
        assert rows(store.stored(spark)) == rows(store.read(spark)) == CURRENT
    # A reader that began before goes on with its own files.
    assert rows(reader) == CURRENT
    store.retire(spark)
    assert rows(store.read(spark)) == CURRENT
    old = os.path.join(store.root.removeprefix("file:"), "generation-0")
    assert spark.read.schema(SCHEMA).parquet(old).count() == 0
    # An older delivery that comes later still loses.
    store.append(spark.createDataFrame([("a", 1, "late")], SCHEMA))
    assert rows(store.read(spark)) == CURRENT


def test_a_stop_half_way_loses_and_doubles_nothing(spark, store, monkeypatch):
    def stop(*_):
        raise RuntimeError("made-up stop before the new generation is named")

    with monkeypatch.context() as patch:
        patch.setattr(GrowingStore, "_note", stop)
        with pytest.raises(RuntimeError):
            store.compact(spark)
    assert rows(store.read(spark)) == CURRENT
    store.append(spark.createDataFrame([("b", 1, "newer")], SCHEMA))
    store.compact(spark)
    assert Counter(r[0] for r in rows(store.stored(spark))) == {"a": 2, "b": 1, None: 1}


def test_equal_rows_of_a_store_without_keys_stay(spark, scratch):
    store = GrowingStore(scratch, SCHEMA)
    for _ in range(2):
        store.append(spark.createDataFrame([("a", 1, "same")], SCHEMA))
    store.compact(spark)
    assert rows(store.stored(spark)) == [("a", 1, "same")] * 2


def test_query_holds_current_rows_only(spark, small_dir):
    got = Counter((r["store"], r["name"], r["line_no"], r["content"]) for r in queries.store_compaction(spark, small_dir).collect())
    expected = Counter(("history", str(r["Date"]), r["row_id"], r["Transaction_details"]) for r in queries.clean_rows(spark, small_dir).collect())
    lines = [(r["file_name"], None, r["line_no"], r["line"]) for r in spark.read.parquet(f"{small_dir}/feed_lines.parquet").collect()]
    lines += [(r["file_name"], r["sent"], r["line_no"], r["line"]) for r in spark.read.parquet(f"{small_dir}/feed_resends.parquet").collect()]
    newest = {}
    for name, sent, _, _ in lines:
        if sent and (newest.get(name) is None or sent > newest[name]):
            newest[name] = sent
    expected += Counter(("drop_files", name, n, line) for name, sent, n, line in lines if sent == newest.get(name))
    latest = queries._latest_documents(spark, small_dir).collect()
    expected += Counter(("rates", str(r["date"]), 1, r["value"]) for r in latest)
    assert got == expected
