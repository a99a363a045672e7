"""Passages found in texts, against the edit distance to every part of each text."""

from __future__ import annotations

import random

from fxledger.llm.decontamination import GRAM, find_passages


def fewest_edits(passage: str, text: str) -> int:
    """Edits that turn the passage into the nearest part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(passage, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[j - 1] + 1))
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(1, len(letters) - 1)
        letters[at : at + rng.choice([0, 1, 2])] = rng.choice(["", "q", "qz"])
    return "".join(letters)


def frames(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


def test_random_passages(spark):
    # Made-up words; the texts hold copies with no edit up to twice as many as are allowed.
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))

    items = [words(rng.randint(4, 40)) for _ in range(25)]
    texts = [f"{words(5)} {edited(rng, rng.choice(items), rng.randint(0, 12))} {words(5)}" for _ in range(120)]
    expected = set()
    for doc, text in enumerate(texts):
        for item, passage in enumerate(items):
            most = min(len(passage) * 8 // 100, (len(passage) - GRAM) // GRAM)
            edits = fewest_edits(passage, " ".join(text.split()))
            if edits <= most:
                expected.add((doc, item, edits))
    assert len(expected) > 20
    assert {tuple(r) for r in find_passages(*frames(spark, texts, items)).collect()} == expected


def test_short_passages_are_found_as_whole_words(spark):
    texts = ["Say: it is so!", "so it isn't", "soit is", "It. Is. So", None, "", "..."]
    items = ["it is so", "so", "it is so", "", None, "?!"]
    rows = sorted(tuple(r) for r in find_passages(*frames(spark, texts, items)).collect())
    assert rows == [(0, 0, 0), (0, 1, 0), (0, 2, 0), (1, 1, 0), (3, 0, 0), (3, 1, 0), (3, 2, 0)]


def test_a_long_passage_with_edits(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefghijkl", k=40_000))
    changed = "".join("z" if i % 2000 == 1000 else letter for i, letter in enumerate(passage))
    rows = find_passages(*frames(spark, [f"{passage[:500]} {changed} end", passage[:30_000]], [passage])).collect()
    assert [tuple(r) for r in rows] == [(0, 0, 20)]
