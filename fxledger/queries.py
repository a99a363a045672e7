"""Ready-to-run queries over a folder of ledger tables.

Each function takes a session and a folder holding ``bank_txns.parquet``,
``feed_lines.parquet``, ``rate_files.parquet`` and ``rate_messages.parquet``
(some also ``feed_resends.parquet`` or ``account_postings.parquet``) and returns a DataFrame.  Jobs that write (sinks, the daily job, catalog
tables) write into a fresh folder under the session's shared checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger import session
from fxledger.operators import balances, convert, quality, rates, reports, revisions
from fxledger.operators.ranking import with_positions
from fxledger.plans import feed, growing, reruns, storage
from fxledger.schema import (
    BRONZE_SCHEMA,
    DEPOSIT,
    FEED_RESENDS_SCHEMA,
    LEGACY_RATES_FOLDER,
    RATES_FOLDER,
    REJECTED_SCHEMA,
    TXN_SCHEMA,
    WITHDRAWAL,
)
from fxledger.sources import messages, tables
from fxledger.streaming import rates as rate_stream

RUN_DATE = dt.date(2024, 11, 29)
NEXT_DATE = dt.date(2024, 11, 30)
TARGET = "SGD"
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 6, 30)
RERUN_START = dt.date(2024, 11, 1)
RERUN_END = dt.date(2024, 11, 30)


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_transactions(spark, f"{data_dir}/bank_txns.parquet")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed_lines(spark, f"{data_dir}/feed_lines.parquet")


def _resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_feed_resends(spark, f"{data_dir}/feed_resends.parquet")


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_rate_objects(spark, f"{data_dir}/rate_files.parquet")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_rate_messages(spark, f"{data_dir}/rate_messages.parquet")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_rows(_txns(spark, data_dir))


def _rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.rate_table(_objects(spark, data_dir))


# --- validation -----------------------------------------------------------


def run_date_filter(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Transactions of one run date, unchanged, before any validation."""
    return quality.run_date_filter(_txns(spark, data_dir), run_date)


def amount_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with null/NaN amounts as 0.0 and missing-value currency texts as null."""
    return quality.fill_amounts(_txns(spark, data_dir))


def integrity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """flag1/flag2 per transaction: a non-zero leg without a currency."""
    return quality.flag_transactions(_txns(spark, data_dir)).select(
        "row_id", "Account_ID", "Date", "Withdrawal_amt", "Withdrawal_currency",
        "Deposit_amt", "Deposit_currency", "flag1", "flag2",
    )


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated transactions whose legs both pass the integrity rule, with filled values."""
    return _clean(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated transactions with at least one flagged leg, flags included."""
    return quality.rejected_rows(_txns(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after the amount fill, in one pass."""
    return quality.null_profile(_txns(spark, data_dir))


def daily_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date, how validation splits the rows and the reject share."""
    return quality.daily_quality_summary(_txns(spark, data_dir))


def repeated_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows equal in every column but row_id, reported, never removed."""
    return quality.repeated_transaction_groups(_txns(spark, data_dir))


def stage_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n clean rows with the smallest row_id, for a person checking a run."""
    return reports.stage_preview(_clean(spark, data_dir), n)


# --- rates ----------------------------------------------------------------


def rate_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate table of every landed daily document, dated by file name.

    The documents that add no rows are counted and logged while the table is built.
    """
    table, _ = rates.counted_rate_table(_objects(spark, data_dir))
    return table


def rate_day_scan(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Rate rows of the single document of a run date, as the daily job reads them."""
    return rates.rate_day(_objects(spark, data_dir), run_date)


def legacy_rate_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate rows of the older SGD-based documents, dated by file name."""
    return rates.legacy_rate_table(_objects(spark, data_dir))


def rate_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate objects that add no rows or look suspect, with the reason, for refetching."""
    return rates.rate_file_audit(_objects(spark, data_dir))


def rate_calendar_gaps(
    spark: SparkSession, data_dir: str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar days without a usable rate document, with their run of missing days."""
    return rates.rate_calendar_gaps(_rate_table(spark, data_dir), start, end)


def mixed_base_guard(spark: SparkSession, data_dir: str, target: str | None = "USD") -> DataFrame:
    """Rates of both folders per unit of a target; fails without a target when bases differ."""
    objects = _objects(spark, data_dir)
    return rates.rebase_rates(
        {
            RATES_FOLDER: rates.rate_table(objects, RATES_FOLDER),
            LEGACY_RATES_FOLDER: rates.rate_table(objects, LEGACY_RATES_FOLDER),
        },
        target,
    )


# --- conversion -----------------------------------------------------------


def withdrawal_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the rate of their withdrawal currency on their own date."""
    return convert.attach_rate(_clean(spark, data_dir), _rate_table(spark, data_dir), WITHDRAWAL)


def deposit_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the rate of their deposit currency on their own date."""
    return convert.attach_rate(_clean(spark, data_dir), _rate_table(spark, data_dir), DEPOSIT)


def normalize_to_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with both legs converted to the rates' base (USD): the processed rows."""
    return convert.normalize_to_base(_clean(spark, data_dir), _rate_table(spark, data_dir))


def convert_to_target(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Clean rows with both legs expressed in a target currency (SGD by default)."""
    return convert.convert_to_target(_clean(spark, data_dir), _rate_table(spark, data_dir), target)


def casefold_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion to USD matching upper-cased currency codes."""
    out = convert.normalize_to_base(_clean(spark, data_dir), _rate_table(spark, data_dir), casefold=True)
    return out.select(
        "row_id", "Date", "Withdrawal_amt", "Withdrawal_currency", "Deposit_amt",
        "Deposit_currency", "Withdrawal_rate", "Deposit_rate",
        "normalized_withdrawal", "normalized_deposit",
    )


def missing_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero legs without a positive rate on their date, which totals would skip."""
    return convert.missing_rate_audit(_clean(spark, data_dir), _rate_table(spark, data_dir))


def legacy_sgd_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the older documents' days converted straight into SGD."""
    return convert.convert_with_documents(
        _clean(spark, data_dir), rates.legacy_rate_table(_objects(spark, data_dir))
    )


# --- reports --------------------------------------------------------------


def _sgd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_to_target(spark, data_dir, TARGET)


def _sgd_leg(spark: SparkSession, data_dir: str, leg) -> DataFrame:
    return convert.convert_to_target(
        _clean(spark, data_dir), _rate_table(spark, data_dir), TARGET, legs_to_convert=(leg,)
    )


def monthly_withdrawal_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """SGD withdrawals per calendar month, counting rows that could not be converted."""
    return reports.monthly_leg_total(
        _sgd_leg(spark, data_dir, WITHDRAWAL), "normalized_withdrawal", "total_withdrawal"
    )


def monthly_deposit_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """SGD deposits per calendar month, counting rows that could not be converted."""
    return reports.monthly_leg_total(
        _sgd_leg(spark, data_dir, DEPOSIT), "normalized_deposit", "total_deposit"
    )


def account_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: SGD totals of both legs and row counts."""
    return reports.account_monthly_totals(_sgd_rows(spark, data_dir))


def avg_monthly_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's mean monthly SGD deposit over its months with clean rows."""
    return reports.avg_monthly_deposit(account_monthly_totals(spark, data_dir))


def top_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with the highest average monthly SGD deposit, ranked."""
    return reports.top_accounts(avg_monthly_deposit(spark, data_dir), k)


def monthly_currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, leg and currency as written: legs that moved money and their total."""
    return reports.monthly_currency_mix(_clean(spark, data_dir))


def monthly_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per month (HyperLogLog++), exact row counts."""
    return reports.monthly_active_accounts_approx(_clean(spark, data_dir))


def daily_withdrawal_ranking(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """One day's processed rows numbered by converted withdrawal, largest first."""
    day = quality.clean_rows(quality.run_date_filter(_txns(spark, data_dir), run_date))
    processed = convert.normalize_to_base(day, rates.rate_day(_objects(spark, data_dir), run_date))
    ranked = with_positions(
        processed, [F.desc_nulls_last("normalized_withdrawal"), F.asc("row_id")]
    )
    return ranked.select("position", *processed.columns)


def account_balance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose balance doesn't follow from the account's posting before them."""
    return balances.balance_gaps(tables.read_postings(spark, f"{data_dir}/account_postings.parquet"))


# --- raw CSV feed ---------------------------------------------------------


def _ingested(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    root = session.new_run_dir(spark, label)
    return feed.ingest_feed(spark, _lines(spark, data_dir), f"{root}/typed", f"{root}/quarantine")


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All drop files ingested into a typed table, malformed lines quarantined."""
    return _ingested(spark, data_dir, "raw_feed_ingest")


def feed_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole conversion from raw drop files: parse, validate, convert to USD."""
    return feed.run_feed_normalization(
        spark, _lines(spark, data_dir), _objects(spark, data_dir),
        session.new_run_dir(spark, "feed_normalization"),
    ).drop("sent")


def feed_redelivery_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed drop-file rows after branches sent files again; only changed dates are converted anew."""
    root, objects = session.new_run_dir(spark, "feed_redelivery_rerun"), _objects(spark, data_dir)
    feed.run_feed_normalization(spark, _lines(spark, data_dir), objects, root)
    return feed.run_feed_normalization(spark, _resends(spark, data_dir), objects, root)


def _rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.rate_versions(messages.decode_messages(_messages(spark, data_dir)))


def feed_conversion_as_known(spark: SparkSession, data_dir: str, target: str = TARGET) -> DataFrame:
    """Drop-file rows in SGD at the rates known when their file arrived, and at today's."""
    rows = feed.newest_rows(_lines(spark, data_dir), _resends(spark, data_dir))
    return feed.conversion_as_known(rows, _rate_versions(spark, data_dir), target)


def feed_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: lines skipped, malformed, clean, rejected and late."""
    return feed.feed_file_quality(_lines(spark, data_dir))


# --- sinks and tables -----------------------------------------------------


def _day_clean(spark: SparkSession, data_dir: str, run_date: dt.date) -> DataFrame:
    return quality.clean_rows(quality.run_date_filter(_txns(spark, data_dir), run_date))


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left in the stores that only grow once they are compacted.

    The history takes in its clean rows in several appends, the file store every delivery of
    the drop files, and the landing the rate messages.
    """
    root = session.new_run_dir(spark, "store_compaction")
    history = growing.GrowingStore(f"{root}/history", TXN_SCHEMA)
    files = growing.GrowingStore(f"{root}/drop_files", FEED_RESENDS_SCHEMA, key="file_name", version="sent")
    rates_root = f"{root}/rates"
    clean, sent_again = _clean(spark, data_dir), _resends(spark, data_dir)
    half = F.pmod("row_id", F.lit(2)) == 0
    for part in (clean.where(half), clean.where(~half)):
        history.append(part)
    # Newer deliveries may come first.
    for part in (sent_again, _lines(spark, data_dir).withColumn("sent", F.lit(None).cast("timestamp_ntz"))):
        files.append(part)
    rate_stream.merge_batch(_messages(spark, data_dir), rates_root)
    stores = (history, files, rate_stream.landing_store(rates_root))
    for store in stores:
        store.compact(spark)
        store.retire(spark)
    day = F.date_format(F.col("date"), "yyyy-MM-dd")
    held = [
        (F.date_format("Date", "yyyy-MM-dd"), F.col("row_id"), F.col("Transaction_details")),
        (F.col("file_name"), F.col("line_no"), F.col("line")),
        (day, F.lit(1).cast("long"), F.col("value")),
    ]
    rows = [
        store.stored(spark).select(F.lit(name).alias("store"), *[c.alias(n) for c, n in zip(columns, ("name", "line_no", "content"))])
        for name, store, columns in zip(("history", "drop_files", "rates"), stores, held)
    ]
    return rows[0].union(rows[1]).union(rows[2])


# --- rate backfill and stream --------------------------------------------


def rate_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rate message decoded into base, payload date and a map of rates."""
    return messages.decode_messages(_messages(spark, data_dir))


def rate_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per revision and currency of the rate messages."""
    return messages.flatten_revisions(messages.decode_messages(_messages(spark, data_dir)))


def _latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_stream.latest_revisions(rate_stream.decode_with_value(_messages(spark, data_dir)))


def stream_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate table of the newest document per date on the topic."""
    return rate_stream.stream_rate_table(_latest_documents(spark, data_dir))


def stream_vs_files_rate_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of the topic missing from, or differing from, the daily rate files."""
    return rate_stream.compare_with_files(
        rate_stream.stream_rate_table(_latest_documents(spark, data_dir)), _rate_table(spark, data_dir)
    )


def rate_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid daily document published as one keyed JSON message."""
    folder = session.new_run_dir(spark, "rate_stream_publish")
    rate_stream.write_messages(rate_stream.publish_rate_documents(_rate_table(spark, data_dir)), folder)
    return spark.read.schema("key string, value string").json(folder)




def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rate of the topic with the time span in which it was the newest known."""
    return _rate_versions(spark, data_dir)


def late_rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose rates were corrected two or more days later: rerun candidates."""
    return revisions.late_rate_corrections(messages.decode_messages(_messages(spark, data_dir)))


def rate_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each currency's rate moved between a date's first and newest revision."""
    decoded = messages.decode_messages(_messages(spark, data_dir))
    return revisions.rate_revision_drift(messages.flatten_revisions(decoded))


def unconverted_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per leg and currency code: non-zero clean legs that cannot be converted."""
    return convert.unconverted_by_currency(_clean(spark, data_dir), _rate_table(spark, data_dir))


def rewritten_rate_files(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Daily rate documents rewritten a week or more after their date: rerun candidates."""
    return rates.rewritten_documents(_objects(spark, data_dir), min_days)


def rerun_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates to rerun, with the reason: late feed rows, late rate revisions, rewritten rate files."""
    return reruns.rerun_candidates(
        _lines(spark, data_dir), _messages(spark, data_dir), _objects(spark, data_dir)
    )
