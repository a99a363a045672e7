"""Command-line entry point for the batch jobs, for use with spark-submit.

    spark-submit --py-files fxledger.zip fxledger/cli.py daily --tables s3://bank/raw \\
        --store s3://bank/ledger --start 2024-11-29 [--end 2024-11-30]
    ... fxledger/cli.py daily --csv s3://bank/drops/2024-11-29.csv --rates s3://bank/exchange_rates \\
        --store s3://bank/ledger --start 2024-11-29
    ... fxledger/cli.py full-history --tables ... --store ... [--clear-emptied]
    ... fxledger/cli.py ingest-feed --tables ... --out s3://bank/feed [--drop-date 2024-11-29]
    ... fxledger/cli.py query --tables ... --name top_accounts --out s3://bank/reports/top

``--tables`` names the folder holding the input tables (``bank_txns``,
``feed_lines``, ``rate_files``, ``rate_messages`` as Parquet).  The daily job can
start from plain files instead: ``--csv`` names a folder of drop files, or one file, and
``--rates`` the folder of ``<date>.json`` documents.  Lines that don't fit are set aside in
the store's ``quarantine``.  The session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fxledger import queries
from fxledger.plans import daily, feed
from fxledger.sources import tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fxledger")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="run the daily job for one date or a range")
    source = d.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--csv", help="transaction CSV files; needs --rates")
    d.add_argument("--rates", help="folder of <date>.json rate documents")
    d.add_argument("--store", required=True)
    d.add_argument("--table-prefix", default="ledger")
    d.add_argument("--start", help="date to run; with --csv, the latest drop date by default")
    d.add_argument("--end")
    h = sub.add_parser("full-history", help="convert all dates and replace their partitions")
    h.add_argument("--tables", required=True)
    h.add_argument("--store", required=True)
    h.add_argument("--table-prefix", default="ledger")
    h.add_argument("--clear-emptied", action="store_true", help="empty processed dates without clean rows")
    f = sub.add_parser("ingest-feed", help="parse, quarantine and store the raw drop files")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--drop-date", help="ingest only the files dropped on this date (yyyy-MM-dd)")
    q = sub.add_parser("query", help="run one named query and write its rows as Parquet")
    q.add_argument("--tables", required=True)
    q.add_argument("--name", required=True)
    q.add_argument("--out", required=True)
    return p


def run(spark: SparkSession, argv: list[str]) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    from_files = args.command == "daily" and args.csv is not None
    if from_files and args.rates is None:
        parser.error("--csv needs --rates")
    if args.command == "daily" and not from_files and args.start is None:
        parser.error("--tables needs --start")
    src = None if from_files else args.tables.rstrip("/")
    if from_files:
        store = daily.LedgerStore(args.store.rstrip("/"), args.table_prefix, daily.FILE_ROW)
        daily.run_daily_from_files(spark, args.csv, args.rates, store, args.start, args.end)
    elif args.command in ("daily", "full-history"):
        store = daily.LedgerStore(args.store.rstrip("/"), args.table_prefix)
        txns = tables.read_transactions(spark, f"{src}/bank_txns.parquet")
        objects = tables.read_rate_objects(spark, f"{src}/rate_files.parquet")
        if args.command == "daily":
            daily.run_daily(spark, txns, objects, store, args.start, args.end)
        else:
            daily.run_full_history(spark, txns, objects, store, args.clear_emptied)
    elif args.command == "ingest-feed":
        lines = tables.read_feed_lines(spark, f"{src}/feed_lines.parquet")
        if args.drop_date:
            lines = lines.where(F.col("file_name").endswith(f"txn_{args.drop_date}.csv"))
        out = args.out.rstrip("/")
        feed.ingest_feed(spark, lines, f"{out}/typed", f"{out}/quarantine")
    else:
        job = getattr(queries, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name!r}")
        job(spark, src).write.mode("overwrite").parquet(args.out)


def main() -> None:
    spark = SparkSession.builder.appName("fxledger").getOrCreate()
    run(spark, sys.argv[1:])


if __name__ == "__main__":
    main()
