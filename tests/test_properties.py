"""Property tests: Spark operators against plain-Python statements of the rules."""

import csv
import datetime as dt
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fxledger.operators import convert, quality, rates
from fxledger.schema import MISSING_TEXTS, TXN_SCHEMA
from tests.rows import objects, rate_doc

DAY = dt.date(2024, 5, 1)
SETTINGS = settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

amounts = st.one_of(
    st.none(), st.just(float("nan")), st.just(0.0), st.just(-0.0),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2)),
)
currencies = st.sampled_from([None, "", "NA", "null", "eur", " GBP", "USD", "EUR", "XYZ", "INR"])
dates = st.sampled_from([DAY, None, DAY - dt.timedelta(days=1)])
legs = st.tuples(dates, amounts, currencies, amounts, currencies)


def _filled(a):
    return 0.0 if a is None or (isinstance(a, float) and math.isnan(a)) else a


def _ccy(c):
    return None if c is None or c in MISSING_TEXTS else c


@SETTINGS
@given(st.lists(legs, min_size=1, max_size=40))
def test_flags_and_split_match_the_rule(spark, rows):
    data = [
        (i, 1, d, "memo", None, None, wa, wc, da, dc, 1.0) for i, (d, wa, wc, da, dc) in enumerate(rows)
    ]
    t = spark.createDataFrame(data, TXN_SCHEMA)
    got = {r["row_id"]: (r["flag1"], r["flag2"]) for r in quality.flag_transactions(t).collect()}
    clean = {r["row_id"] for r in quality.clean_rows(t).collect()}
    rejected = {r["row_id"] for r in quality.rejected_rows(t).collect()}
    for i, (d, wa, wc, da, dc) in enumerate(rows):
        f1 = int(_filled(wa) != 0 and _ccy(wc) is None)
        f2 = int(_filled(da) != 0 and _ccy(dc) is None)
        assert got[i] == (f1, f2)
        if d is None:
            assert i not in clean and i not in rejected
        else:
            assert (i in clean) == (f1 == 0 and f2 == 0)
            assert (i in rejected) == (f1 == 1 or f2 == 1)


field_text = st.text(
    alphabet=st.sampled_from(list('abc ,"é\'Ω9-.') + [" "]), min_size=0, max_size=12
)


@SETTINGS
@given(
    st.dictionaries(st.sampled_from(["EUR", "GBP", "INR", "SGD"]), st.floats(min_value=0.01, max_value=500), min_size=1),
    st.lists(st.tuples(amounts, st.sampled_from(["EUR", "GBP", "INR", "SGD", "USD", "JPY"])), min_size=1, max_size=20),
)
def test_conversion_matches_division(spark, doc_rates, legs_in):
    objs = objects(spark, [(f"exchange_rates/{DAY}.json", rate_doc(doc_rates, day=DAY))])
    table = dict(doc_rates, USD=1.0)
    data = [(i, 1, DAY, "m", None, None, a, c, 0.0, None, 1.0) for i, (a, c) in enumerate(legs_in)]
    clean = quality.clean_rows(spark.createDataFrame(data, TXN_SCHEMA))
    out = {r["row_id"]: r["normalized_withdrawal"] for r in convert.normalize_to_base(clean, rates.rate_table(objs)).collect()}
    assert len(out) == len(legs_in)
    for i, (a, c) in enumerate(legs_in):
        a = _filled(a)
        if a == 0:
            assert out[i] == 0.0
        elif c not in table:
            assert out[i] is None
        else:
            assert out[i] == a / table[c]
