"""Small hand-made inputs for tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fxledger.schema import RATE_OBJECTS_SCHEMA, TXN_SCHEMA

RUN = dt.date(2024, 5, 1)
NAN = float("nan")

# (row_id, Date, withdrawal amount, withdrawal currency, deposit amount, deposit currency)
EDGE_LEGS = [
    (1, RUN, 100.0, "EUR", None, None),
    (2, RUN, None, None, 160.0, "INR"),
    (3, RUN, 10.0, "SGD", 4.0, "USD"),
    (4, RUN, 0.0, None, 0.0, "EUR"),
    (5, RUN, 10.0, None, 0.0, None),
    (6, RUN, 0.0, None, 10.0, None),
    (7, RUN, 10.0, None, 10.0, None),
    (8, RUN, 10.0, "EUR", 10.0, None),
    (9, RUN, -50.0, "EUR", 0.0, None),
    (10, RUN, 10.0, "JPY", 0.0, None),
    (11, RUN, 10.0, "eur", 0.0, None),
    (12, RUN, 10.0, "XXX", 0.0, None),
    (13, RUN, 10.0, "NA", 0.0, None),
    (14, RUN, NAN, None, 0.0, None),
    (15, RUN, 100.0, "EUR", None, None),
    (16, RUN - dt.timedelta(days=1), 10.0, None, 0.0, None),
    (17, None, 100.0, "EUR", None, None),
]

EDGE_RATES = {"USD": 1, "SGD": 1.25, "EUR": 0.5, "INR": 80, "XXX": 0}


def txn_rows(legs=EDGE_LEGS, account=10001):
    out = []
    for row_id, day, wa, wc, da, dc in legs:
        out.append(
            (row_id, account, day, f"memo {row_id}", None, "01-05-2024", wa, wc, da, dc, 1000.0)
        )
    return out


def txns(spark, legs=EDGE_LEGS):
    return spark.createDataFrame(txn_rows(legs), TXN_SCHEMA)


def rate_doc(rates, base="USD", day=None, **extra):
    doc = {"base": base, **extra, "rates": rates}
    if day is not None:
        doc["date"] = str(day)
    return json.dumps(doc, indent=2)


def objects(spark, items):
    """Rate objects from (path, body) pairs."""
    stamp = dt.datetime(2024, 6, 1, 12, 0)
    return spark.createDataFrame([(p, b, stamp) for p, b in items], RATE_OBJECTS_SCHEMA)


def edge_objects(spark):
    return objects(spark, [(f"exchange_rates/{RUN}.json", rate_doc(EDGE_RATES, day=RUN))])
