"""Every query stated in SQL returns the same rows as its DuckDB statement."""

import os

import pytest

from fxledger import queries
from fxledger.reference_sql import BY_QUERY
from tests.compare import diff, duckdb_rows


def _check(spark, data_dir, name):
    df = getattr(queries, name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_small_tables(spark, small_dir, name):
    _check(spark, small_dir, name)
