"""Rate documents: parsing, base rows, audit reasons, gaps and the base guard."""

import datetime as dt

import pytest

from fxledger.operators import rates
from tests.rows import objects, rate_doc

# Made-up landed objects, including broken ones.
ITEMS = [
    ("exchange_rates/2024-01-01.json", rate_doc({"USD": 1, "EUR": 0.9, "JPY": 150}, day="2024-01-01")),
    ("exchange_rates/2024-01-02.json", rate_doc({"EUR": 0.91, "VES": 36.2, "BAD": None, "TXT": "1.5"}, day="2024-01-02")),
    ("exchange_rates/2024-01-03.json", '{"base": "USD", "rat'),
    ("exchange_rates/2024-01-04.json", '{"error": "quota exceeded"}'),
    ("exchange_rates/2024-01-06.json", rate_doc({"USD": 1, "EUR": 0}, day="2024-01-05")),
    ("exchange_rates/2024-02-30.json", rate_doc({"USD": 1})),
    ("exchange_rates/_SUCCESS", ""),
    ("exchange_rates/README.txt", "Daily rate documents."),
    ("exchange_rates/2024-01-07.json.tmp", '{"base": "USD"'),
    ("exchange_rates/latest.json", rate_doc({"USD": 1})),
    ("legacy_rates/2023-01-02.json", rate_doc({"USD": 0.74, "EUR": 0.7}, base="SGD")),
]


@pytest.fixture
def objs(spark):
    return objects(spark, ITEMS)


def test_rate_table_rows(objs):
    got = {(str(r["date"]), r["currency"]): r["rate"] for r in rates.rate_table(objs).collect()}
    assert got[("2024-01-01", "JPY")] == 150.0
    assert got[("2024-01-02", "USD")] == 1.0  # base row added
    assert ("2024-01-02", "BAD") not in got and ("2024-01-02", "TXT") not in got
    assert got[("2024-01-02", "VES")] == 36.2
    assert got[("2024-01-06", "EUR")] == 0.0  # zero kept, date from the path
    assert not any(d in ("2024-01-03", "2024-01-04", "2024-02-30") for d, _ in got)
    assert len({d for d, _ in got}) == 3


def test_rate_table_counts_documents_without_rows(spark, objs):
    from pyspark.sql import Observation

    seen = Observation("rate_docs")
    rates.rate_table(objs, observation=seen).collect()
    assert seen.get == {"documents": 5, "documents_without_rows": 2}


def test_legacy_table_has_sgd_base_row(objs):
    got = {r["currency"]: r["rate"] for r in rates.legacy_rate_table(objs).collect()}
    assert got == {"USD": 0.74, "EUR": 0.7, "SGD": 1.0}


def test_rate_day_is_empty_for_a_bad_document(objs):
    assert rates.rate_day(objs, dt.date(2024, 1, 3)).count() == 0
    assert rates.rate_day(objs, dt.date(2024, 1, 5)).count() == 0
    assert rates.rate_day(objs, dt.date(2024, 1, 1)).count() == 3


def test_audit_reasons(objs):
    got = {(r["path"], r["reason"]) for r in rates.rate_file_audit(objs).collect()}
    assert ("exchange_rates/_SUCCESS", "name") in got
    assert ("exchange_rates/2024-01-07.json.tmp", "name") in got
    assert ("exchange_rates/latest.json", "name") in got
    assert ("exchange_rates/2024-02-30.json", "name") in got
    assert ("exchange_rates/2024-01-03.json", "parse") in got
    assert ("exchange_rates/2024-01-04.json", "no_rates") in got
    assert ("exchange_rates/2024-01-02.json", "bad_rate") in got
    assert ("exchange_rates/2024-01-02.json", "no_base") in got
    assert ("exchange_rates/2024-01-06.json", "date_mismatch") in got
    assert ("exchange_rates/2024-01-06.json", "bad_rate") in got
    assert not any(p == "exchange_rates/2024-01-01.json" for p, _ in got)
    assert not any(p.startswith("legacy_rates/") for p, _ in got)


def test_calendar_gaps(objs):
    gaps = {str(r["date"]): (str(r["gap_start"]), r["gap_days"]) for r in rates.rate_calendar_gaps(rates.rate_table(objs), "2024-01-01", "2024-01-08").collect()}
    assert gaps == {
        "2024-01-03": ("2024-01-03", 3),
        "2024-01-04": ("2024-01-03", 3),
        "2024-01-05": ("2024-01-03", 3),
        "2024-01-07": ("2024-01-07", 2),
        "2024-01-08": ("2024-01-07", 2),
    }


def test_mixed_bases_need_a_target(objs):
    sources = {"exchange_rates": rates.rate_table(objs), "legacy_rates": rates.legacy_rate_table(objs)}
    with pytest.raises(ValueError):
        rates.rebase_rates(sources, None)
    got = {(str(r["date"]), r["currency"]): (r["rate"], r["source"]) for r in rates.rebase_rates(sources, "USD").collect()}
    assert got[("2023-01-02", "USD")] == (1.0, "legacy_rates")
    assert got[("2023-01-02", "SGD")][0] == pytest.approx(1 / 0.74)
    assert got[("2024-01-01", "JPY")] == (150.0, "exchange_rates")


def test_counted_rate_table(objs):
    table, counts = rates.counted_rate_table(objs)
    assert counts == {"documents": 5, "documents_without_rows": 2}
    assert table.count() == rates.rate_table(objs).count()
