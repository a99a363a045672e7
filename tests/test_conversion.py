"""Conversion at daily rates: hand-made cases and the two worked examples."""

import datetime as dt

import pytest

from fxledger.operators import convert, quality, rates
from tests.rows import RUN, edge_objects, objects, rate_doc, txns


@pytest.fixture
def clean(spark):
    return quality.clean_rows(txns(spark))


@pytest.fixture
def rate_rows(spark):
    return rates.rate_table(edge_objects(spark))


def _pairs(df, a="normalized_withdrawal", b="normalized_deposit"):
    return {r["row_id"]: (r[a], r[b]) for r in df.collect()}


def test_normalize_to_usd(clean, rate_rows):
    got = _pairs(convert.normalize_to_base(clean, rate_rows))
    assert got[1] == (200.0, 0.0)
    assert got[2] == (0.0, 2.0)
    assert got[3] == (8.0, 4.0)
    assert got[4] == (0.0, 0.0)
    assert got[9] == (-100.0, 0.0)
    assert got[10] == (None, 0.0)
    assert got[11] == (None, 0.0)
    assert got[12] == (None, 0.0)
    assert got[14] == (0.0, 0.0)
    assert got[15] == (200.0, 0.0)
    assert len(got) == 10


def test_convert_to_sgd(clean, rate_rows):
    got = _pairs(convert.convert_to_target(clean, rate_rows, "SGD"))
    assert got[1] == (250.0, 0.0)
    assert got[2] == (0.0, 2.5)
    assert got[3] == (10.0, 5.0)
    assert got[9] == (-125.0, 0.0)
    assert got[10] == (None, 0.0)


def test_casefold_matches_lower_case_codes(clean, rate_rows):
    got = _pairs(convert.normalize_to_base(clean, rate_rows, casefold=True))
    assert got[11] == (20.0, 0.0)
    assert got[10] == (None, 0.0)


def test_missing_rate_audit_lists_unconvertible_legs(clean, rate_rows):
    listed = {(r["row_id"], r["leg"]) for r in convert.missing_rate_audit(clean, rate_rows).collect()}
    assert listed == {(10, "withdrawal"), (11, "withdrawal"), (12, "withdrawal")}


def test_lookup_keeps_row_count(clean, rate_rows):
    out = convert.normalize_to_base(clean, rate_rows)
    assert out.count() == clean.count()


def test_missing_day_never_borrows_rates(spark, clean):
    other_day = objects(spark, [("exchange_rates/2024-04-30.json", rate_doc({"EUR": 0.5}, day="2024-04-30"))])
    got = _pairs(convert.normalize_to_base(clean, rates.rate_table(other_day)))
    assert got[1] == (None, 0.0)


def test_legacy_sgd_example(spark):
    day = dt.date(2023, 1, 5)
    legacy = objects(spark, [(f"legacy_rates/{day}.json", rate_doc({"USD": 0.74}, base="SGD"))])
    t = txns(spark, [(1, day, 742.0, "USD", 0.0, None)])
    out = convert.convert_with_documents(quality.clean_rows(t), rates.legacy_rate_table(legacy)).first()
    assert round(out["sgd_withdrawal"], 2) == 1002.70


def test_usd_to_sgd_example_adds_missing_base_rate(spark):
    docs = objects(spark, [(f"exchange_rates/{RUN}.json", rate_doc({"SGD": 1.34}, day=RUN))])
    t = txns(spark, [(1, RUN, 100.0, "USD", 0.0, None)])
    out = convert.convert_to_target(quality.clean_rows(t), rates.rate_table(docs), "SGD").first()
    assert out["normalized_withdrawal"] == pytest.approx(134.0)


def test_conversion_plan_is_broadcast_without_python(clean, rate_rows):
    plan = convert.normalize_to_base(clean, rate_rows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_large_rate_table_falls_back_to_shuffle_join(clean, rate_rows):
    lookup = convert.RateLookup.of(rate_rows, max_broadcast_rows=1)
    assert not lookup.sized.broadcast
    got = _pairs(convert.normalize_to_base(clean, lookup))
    assert got[1] == (200.0, 0.0)


def test_mixed_bases_are_refused(spark):
    day = "2024-05-01"
    docs = objects(
        spark,
        [
            (f"exchange_rates/{day}.json", rate_doc({"EUR": 0.5}, day=day)),
            ("exchange_rates/2024-05-02.json", rate_doc({"USD": 2.0}, base="EUR", day="2024-05-02")),
        ],
    )
    with pytest.raises(ValueError):
        convert.RateLookup.of(rates.rate_table(docs))
