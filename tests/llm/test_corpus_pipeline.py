"""The stages from raw documents to a mix, on odd tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, id string, copies string, kept boolean"
STAGES = dict(corpus_pipeline.STAGES)
WORDS = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("lan", "mer", "dis", "pon", "tar", "vek")]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)) + "."


LONG = prose(99, 30_000)
PASSAGE = prose(98, 70)
# A line of 60 words between different neighbours, an exact and a near copy, a benchmark
# passage, a repeated row, and null, empty, blank and very long texts.
ROWS = [
    (1, f"{prose(1)}\n{PASSAGE}\n{prose(2)}"),
    (2, f"{prose(3)}\n{PASSAGE}\n{prose(4)}"),
    (3, prose(5, 400)),
    (4, prose(5, 400)),
    (5, prose(5, 400).replace("ba", "bo", 1)),
    (6, f"{prose(6)} {prose(50, 40)} {prose(7)}"),
    (7, prose(8)),
    (7, prose(8)),
    (8, None),
    (9, ""),
    (10, " \n "),
    (11, LONG),
    (None, prose(12)),
]


@pytest.fixture
def folder(spark, scratch):
    """The tables that stages read besides documents."""
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    benchmark = spark.createDataFrame([(1, prose(50, 40)), (2, None), (3, "")], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.fixture
def docs(spark):
    rows = [(i, text, "en", ["a", "b", None][n % 3], "x", "y", False) for n, (i, text) in enumerate(ROWS)]
    return spark.createDataFrame(rows, SCHEMA)


def ids(rows) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_quality_rules(spark, docs, folder):
    left = STAGES["quality rules"](spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 2, 11: 1, None: 1}


def test_line_dedup(spark, docs, folder):
    left = STAGES["line dedup"](spark, docs, folder)
    assert left.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in left.collect()}
    assert texts[1] == ROWS[0][1] and texts[2] == f"{prose(3)}\n{prose(4)}"
    assert 4 not in texts and texts[3] == ROWS[2][1]
    assert texts[8] is None and texts[9] == "" and texts[11] == LONG


def test_near_copies(spark, docs, folder):
    left = STAGES["near-copy dedup"](spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left.collect()) == {i: 1 for i in (1, 2, 3, 6, 7, 8, 9, 10, 11, None)}


def test_benchmark(spark, docs, folder):
    left = STAGES["benchmark decontamination"](spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(docs.collect()) - ids(left.collect()) == {6: 1}


def test_mix(spark, docs, folder):
    left = STAGES["source mix"](spark, docs, folder)
    assert left.columns == [c for c in docs.columns if c != "copies"] + ["copies"]
    rows = left.collect()
    assert max(ids(rows).values()) == 1 and None not in ids(rows)
    assert all(row["copies"] in (1, 2) for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_tables_without_rows_or_other_columns(spark, docs, folder, name):
    few = docs.select("doc_id", "text", "source")
    assert STAGES[name](spark, few.limit(0), folder).collect() == []
    assert STAGES[name](spark, few, folder).columns[:3] == few.columns


def test_all_stages(spark, docs, folder):
    docs.withColumn("n_chars", corpus_pipeline.F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in rows} <= {1, 2, 3, 7, 11}
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
