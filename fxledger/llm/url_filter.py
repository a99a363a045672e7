"""URL rules matched by one bit-parallel automaton.

Every rule is a wildcard pattern over a canonical form of the URL.  The patterns
lie one after another in machine words, one bit for each letter, and a Shift-And
step moves all of them over the next letter at once: shift, then mask by the
letters that each bit accepts.  A ``*`` is a bit that keeps itself.  Patterns may
cross word borders.  A task steps through many URLs side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands between host and path in the canonical form; neither can contain it.
_BORDER = b"#"
# URLs that are stepped through side by side.
_BATCH = 4096

# Hosts and paths that verdicts without a more exact rule block.
BLOCKED_GLOBS = (
    "*casino*#*",
    "*pills*#*",
    "*porn*#*",
    "*spam*#*",
    "*viagra*#*",
    "*#*/ads/*",
    "*#*.exe",
    "*#*.zip",
)


@dataclass(frozen=True)
class HostRule:
    """Allows or blocks a host, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobSet:
    """Patterns of letters, ``?`` (any letter) and ``*`` (any letters) over whole texts."""

    def __init__(self, globs: Sequence[bytes]):
        bits = sum(1 + len(glob.replace(b"*", b"")) for glob in globs)
        self.words = max(1, -(-bits // 64))
        accepts = np.zeros((256, self.words * 64), bool)
        stays = np.zeros(self.words * 64, bool)
        begins, ends, at = [], [], 0
        for glob in globs:
            begins.append(at)
            for letter in glob:
                if letter == ord("*"):
                    stays[at] = True
                else:
                    at += 1
                    accepts[slice(None) if letter == ord("?") else letter, at] = True
            ends.append(at)
            at += 1
        self.accepts, self.stays = _packed(accepts), _packed(stays)
        self.begins = _packed(np.isin(np.arange(self.words * 64), begins))
        self.ends = np.array(ends, np.int64)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """For each text and pattern: does the pattern fit the whole text?"""
        found = np.zeros((len(texts), len(self.ends)), bool)
        sizes = np.array([len(text) for text in texts], np.int64)
        # By falling length, the texts that still have letters come first.
        order = np.argsort(-sizes, kind="stable")
        for start in range(0, len(texts), _BATCH):
            rows = order[start : start + _BATCH]
            letters = np.frombuffer(b"".join(texts[i] for i in rows), np.uint8)
            begins = np.cumsum(sizes[rows]) - sizes[rows]
            state = np.tile(self.begins, (len(rows), 1))
            for step in range(sizes[rows[0]]):
                live = np.searchsorted(-sizes[rows], -step)
                now = state[:live]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:live] = moved & self.accepts[letters[begins[:live] + step]] | now & self.stays
            found[rows] = state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64) & np.uint64(1)
        return found


def _packed(bits: np.ndarray) -> np.ndarray:
    """Booleans as 64-bit words, the first of them lowest."""
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8").astype(np.uint64)


def judge_urls(
    pages: DataFrame, rules: Sequence[HostRule], blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  The host lies
    between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    lower-cased; the path goes on to ``?`` or ``#``.  Both are empty for null URLs and
    URLs without ``://``.  The longest fitting rule decides; ``rule`` is null where
    none fits, and then the verdict is ``block`` if one of the ``blocked`` patterns
    fits ``host#path`` and ``allow`` otherwise.
    """
    ranked = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    globs = [f"*.{rule.host}#{rule.path}*".encode() for rule in ranked]
    globs += [f"?{glob}".encode() if not glob.startswith("*") else glob.encode() for glob in blocked]
    names, allows = [rule.name for rule in ranked], [rule.allow for rule in ranked]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobSet(globs)
        for batch in batches:
            hosts = [_lower(host) for host in batch["host"].to_pylist()]
            paths = batch["path"].to_pylist()
            fits = automaton.matches(
                [b"." + host.encode() + _BORDER + path.encode() for host, path in zip(hosts, paths)]
            )
            by_rule = fits[:, : len(names)]
            best = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if names else 0, -1)
            block = fits[:, len(names) :].any(axis=1)
            verdicts = [allows[i] if i >= 0 else not bad for i, bad in zip(best, block)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"],
                    pa.array(hosts, pa.string()),
                    batch["path"],
                    pa.array([names[i] if i >= 0 else None for i in best], pa.string()),
                    pa.array(["allow" if ok else "block" for ok in verdicts], pa.string()),
                ],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    place = F.instr("url", "://")
    rest = F.when(place > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select(F.col("page_id").cast("long"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        F.regexp_extract("rest", r"\A([^/?#]*)", 1).alias("host"),
        F.regexp_extract("rest", r"\A[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )


_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _lower(text: str) -> str:
    return text.translate(_LOWER)
