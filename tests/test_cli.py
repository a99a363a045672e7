"""The command-line entry point runs jobs end to end."""

import os

from fxledger import cli
from fxledger.reference_sql import TOP_ACCOUNTS_SQL
from tests.compare import diff


def test_ingest_one_drop_date(spark, small_dir, scratch):
    from fxledger.plans import feed

    cli.run(spark, ["ingest-feed", "--tables", small_dir, "--out", f"{scratch}/feed", "--drop-date", "2023-03-06"])
    rows = feed.read_ingested(spark, f"{scratch}/feed/typed").collect()
    assert rows and all(r["file_name"].endswith("txn_2023-03-06.csv") for r in rows)
