"""Feed and message queries without SQL, checked against plain-Python versions on the dirty tables."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from fxledger import queries
from fxledger.reference_sql import RATE_HISTORY_SCAN_SQL
from tests import brute_feed
from tests.compare import diff, duckdb_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no dirty table set")
    return path


@pytest.fixture(scope="module")
def lines(spark, odd):
    df = spark.read.parquet(f"{odd}/feed_lines.parquet")
    return [tuple(r) for r in df.select("file_name", "line_no", "line").collect()]


def _drop_date(name):
    m = re.search(r"txn_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", name)
    return dt.date.fromisoformat(m.group(1)) if m else None


def _ingested(lines):
    rows, malformed, _ = brute_feed.parse(lines)
    bad = {(f, n) for f, n, _, _ in malformed}
    return [(f, n, _drop_date(f), *rest) for f, n, *rest in rows if (f, n) not in bad]


def _flags(row):
    wa, wc, da, dc = row[8], row[9], row[10], row[11]
    f1 = int((wa or 0.0) != 0 and wc is None)
    f2 = int((da or 0.0) != 0 and dc is None)
    return f1, f2


def test_raw_feed_ingest(spark, odd, lines):
    got = [tuple(r) for r in queries.raw_feed_ingest(spark, odd).collect()]
    assert not diff(got, _ingested(lines))


def test_feed_file_quality(spark, odd, lines):
    rows, malformed, _ = brute_feed.parse(lines)
    ingested = _ingested(lines)
    per_file = defaultdict(list)
    for f, n, line in lines:
        per_file[f].append((n, line))
    expected = []
    for f, items in per_file.items():
        items.sort()
        header = items[0][1].removeprefix("\ufeff")
        header = header[:-1] if header.endswith("\r") else header
        ok = header in (brute_feed.HEADER, "," + brute_feed.HEADER)
        skipped = 0
        if ok:
            skipped = 1 + sum(
                1 for _, l in items[1:] if (l[:-1] if l.endswith("\r") else l) in ("", header)
            )
        mine = [r for r in ingested if r[0] == f]
        clean = sum(1 for r in mine if _flags(r) == (0, 0))
        expected.append(
            (
                f,
                _drop_date(f),
                header.startswith(","),
                len(items),
                skipped,
                sum(1 for m in malformed if m[0] == f),
                clean,
                len(mine) - clean,
                sum(1 for r in mine if r[4] < r[2]),
            )
        )
    got = [tuple(r) for r in queries.feed_file_quality(spark, odd).collect()]
    assert not diff(got, expected)


def test_feed_normalization(spark, odd, lines):
    _, table = duckdb_rows(odd, RATE_HISTORY_SCAN_SQL)
    rate = {(d, c): r for d, _, c, r in table}
    expected = []
    for r in _ingested(lines):
        if _flags(r) != (0, 0):
            continue
        wa, da = r[8] or 0.0, r[10] or 0.0
        wr, dr = rate.get((r[4], r[9])), rate.get((r[4], r[11]))

        def conv(a, x):
            return 0.0 if a == 0 else (None if not x else a / x)

        expected.append((r[0], r[1], r[3], r[4], wa, r[9], da, r[11], wr, dr, conv(wa, wr), conv(da, dr)))
    got = [tuple(r) for r in queries.feed_normalization(spark, odd).collect()]
    assert not diff(got, expected)


def test_rate_message_decode(spark, odd):
    msgs = spark.read.parquet(f"{odd}/rate_messages.parquet").collect()
    expected = []
    for m in msgs:
        try:
            doc = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("rates"), dict):
            continue
        day = doc.get("date")
        date = None
        if isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
            try:
                date = dt.date.fromisoformat(day)
            except ValueError:
                date = None
        base = doc.get("base") if isinstance(doc.get("base"), str) else None
        rates = {
            k: float(v)
            for k, v in doc["rates"].items()
            if isinstance(v, (int, float)) and not isinstance(v, bool)
        }
        expected.append((m["seq"], m["key"], date, base, rates, m["ts"]))
    got = [tuple(r) for r in queries.rate_message_decode(spark, odd).collect()]
    assert not diff(got, expected)


def test_rerun_candidates_collects_the_three_audits(spark, odd, lines):
    got = {(r["date"], r["reason"]): r["n"] for r in queries.rerun_candidates(spark, odd).collect()}
    late = defaultdict(int)
    for r in _ingested(lines):
        if r[4] < r[2]:
            late[r[4]] += 1
    expected = {(d, "late_rows"): n for d, n in late.items()}
    for r in queries.late_rate_corrections(spark, odd).collect():
        expected[(r["date"], "late_rate_revision")] = r["n_late"]
    for r in queries.rewritten_rate_files(spark, odd).collect():
        expected[(r["date"], "rewritten_rate_file")] = expected.get((r["date"], "rewritten_rate_file"), 0) + 1
    assert got == expected
