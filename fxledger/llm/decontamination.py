"""Finding benchmark passages in documents, copied or slightly edited.

An edit spoils at most ``GRAM`` of a passage's character sequences of that length.
So a copy with few edits still shares many of them with the passage, all on nearly
the same diagonal: place in the document minus place in the passage.  Shared
sequences are counted in overlapping bands of diagonals, and only bands with
enough of them are aligned.

The alignment keeps to the diagonals that the edits can reach, so its cost is the length of
the passage times its edits.

Passages that are too short for a shared sequence have no edits to spend.  They are looked up
as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.exchange import in_blocks
from fxledger.llm.words import mixed

GRAM = 10
# Benchmark text that is compared in one pass over the documents.
_PASS_BYTES = 16 << 20
# Lower-case letters, digits and all bytes of other scripts stay; the rest separates words.
_PLAIN = bytes(b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_percent: int = 8) -> DataFrame:
    """One row per document and passage found in it: doc_id, item_id, edits.

    ``benchmark`` has ``item_id`` and ``text``.  Texts are compared in lower case with
    every run of other characters than letters and digits as one blank.  ``edits``
    is the number of characters to insert, delete or replace, at most
    ``edit_percent`` % of the passage.  Passages with fewer than ``GRAM`` characters are
    found where they stand unchanged, between other words.  Null texts and passages without
    letters or digits are never found.  A large benchmark takes several passes over the
    documents.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // _PASS_BYTES) or 1
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    found = None
    for i in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        items = [(row.item_id, _plain(row.text)) for row in part.select("item_id", "text").collect()]
        rows = _find(texts, [item for item in items if item[1]], edit_percent)
        found = rows if found is None else found.union(rows)
    return found


def _plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().translate(_PLAIN).split())


def _gram_hashes(letters: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    if len(letters) < GRAM:
        return np.empty(0, np.uint64)
    two = letters[:-1].astype(np.uint64) << np.uint64(8) | letters[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    eight = four[:-4] << np.uint64(32) | four[4:]
    return mixed(eight[: len(letters) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + two[8:])


def _find(texts: DataFrame, items: list[tuple[int, bytes]], edit_percent: int) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(shared.value, edit_percent)
        for batch in batches:
            rows, start = [], 0
            ids = batch["doc_id"].to_pylist()
            for block in in_blocks(batch["text"].to_pylist()):
                for place, item, edits in index.search([_plain(text) for text in block]):
                    rows.append((ids[start + place], shared.value[item][0], edits))
                start += len(block)
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in columns], ["doc_id", "item_id", "edits"]
            )

    return texts.mapInArrow(search, "doc_id long, item_id long, edits long")


class _Index:
    """Where each character sequence stands in the passages."""

    def __init__(self, items: list[tuple[int, bytes]], edit_percent: int):
        self.items = [text for _, text in items]
        self.short: dict[bytes, list[int]] = {}
        for i, text in enumerate(self.items):
            if len(text) < GRAM:
                self.short.setdefault(text, []).append(i)
        self.most_words = max((text.count(b" ") + 1 for text in self.short), default=0)
        sizes = np.array([len(text) for text in self.items], np.int64)
        # More edits than this could spoil every shared sequence.
        self.edits = np.minimum(sizes * edit_percent // 100, (sizes - GRAM) // GRAM)
        self.least = sizes - GRAM + 1 - GRAM * self.edits
        grams = [_gram_hashes(np.frombuffer(text, np.uint8)) for text in self.items]
        counts = [len(g) for g in grams]
        keys = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(grams)), counts)[order]
        self.place = np.concatenate([*map(np.arange, counts), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> np.uint64(42)] = True

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every passage found."""
        yield from self._search_short(texts)
        letters = np.frombuffer(b"\0".join(texts), np.uint8)
        grams = _gram_hashes(letters)
        places = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        first = np.searchsorted(self.keys, grams[places])
        n = np.searchsorted(self.keys, grams[places], side="right") - first
        places, first, n = places[n > 0], first[n > 0], n[n > 0]
        if not len(places):
            return
        posting = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, diagonal = self.item[posting], np.repeat(places, n) - self.place[posting]
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        # An alignment's diagonals differ by its edits at most, so one of two
        # overlapping bands of twice that width has them all.
        width = self.edits[item] + 1
        offset = diagonal + len(letters)
        bands = np.concatenate([offset // width, offset // width - 1])
        keys = np.tile(item, 2) << 40 | (bands + 1)
        keys, counts = np.unique(keys, return_counts=True)
        item, band = keys >> 40, (keys & ((1 << 40) - 1)) - 1
        best = {}
        for i, b in zip(item[counts >= self.least[item]], band[counts >= self.least[item]]):
            passage, most = self.items[i], int(self.edits[i])
            low = int(b) * (most + 1) - len(letters)
            middle = min(max(low + most + 1 + len(passage) // 2, 0), len(letters) - 1)
            text = int(np.searchsorted(starts, middle, side="right")) - 1
            begin, end = max(low - most, int(starts[text])), min(low + len(passage) + 3 * most + 2, int(starts[text + 1]) - 1)
            edits = _edits(passage, letters[begin:end], most)
            if edits is not None and edits <= best.get((text, i), most):
                best[text, i] = edits
        yield from ((text, int(i), edits) for (text, i), edits in sorted(best.items()))

    def _search_short(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """The passages without a character sequence of their own, as whole words."""
        if not self.short:
            return
        for number, text in enumerate(texts):
            words = text.split()
            runs = {b" ".join(words[i : i + n]) for n in range(1, self.most_words + 1) for i in range(len(words) - n + 1)}
            for run in sorted(runs & self.short.keys()):
                yield from ((number, item, 0) for item in self.short[run])


def _edits(passage: bytes, region: np.ndarray, most: int) -> int | None:
    """Fewest edits that turn the passage into a part of the region, or None above ``most``.

    ``row`` has the edits so far for each diagonal: place in the region minus place in the
    passage, from ``-most`` on.  The passage may begin and end anywhere in the region.
    """
    if passage in region.tobytes():
        return 0
    width = max(len(region) - len(passage), 0) + 2 * most + 1
    # Letters outside the region equal none, which costs as much as leaving them out.
    letters = np.zeros(len(passage) + width, np.uint8)
    inside = region[: len(letters) - most]
    letters[most : most + len(inside)] = inside
    steps = np.arange(width, dtype=np.int32)
    row = np.where(steps < most, most + 1, 0).astype(np.int32)
    for i, letter in enumerate(passage):
        replaced = row + (letters[i : i + width] != letter)
        replaced[:-1] = np.minimum(replaced[:-1], row[1:] + 1)
        row = np.minimum.accumulate(replaced - steps) + steps
        if i % 16 == 0 and row.min() > most:
            return None
    fewest = int(row.min())
    return fewest if fewest <= most else None
