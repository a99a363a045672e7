"""Reference SQL for the ledger queries, for DuckDB over the input tables.

Each statement states in plain SQL what the matching query in
:mod:`fxledger.queries` returns.  The tables are expected as views named
``bank_txns``, ``feed_lines``, ``rate_files`` and ``rate_messages``.  The
statements are tests of the Spark jobs, written independently of them: no
statement is used to compute anything in the library.
"""

from __future__ import annotations

from fxledger.schema import MISSING_TEXTS

MISSING = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TEXTS) + ")"
NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"
TXN = (
    "row_id, Account_ID, Date, Transaction_details, Chq_no, Value_date, Withdrawal_amt, "
    "Withdrawal_currency, Deposit_amt, Deposit_currency, Balance_amt"
)
RUN_DATE = "DATE '2024-11-29'"

FILLED = f"""filled AS (
  SELECT row_id, Account_ID, Date, Transaction_details, Chq_no, Value_date,
    CASE WHEN Withdrawal_amt IS NULL OR isnan(Withdrawal_amt) THEN 0.0 ELSE Withdrawal_amt END AS Withdrawal_amt,
    CASE WHEN Withdrawal_currency IN {MISSING} THEN NULL ELSE Withdrawal_currency END AS Withdrawal_currency,
    CASE WHEN Deposit_amt IS NULL OR isnan(Deposit_amt) THEN 0.0 ELSE Deposit_amt END AS Deposit_amt,
    CASE WHEN Deposit_currency IN {MISSING} THEN NULL ELSE Deposit_currency END AS Deposit_currency,
    Balance_amt
  FROM bank_txns
)"""

FLAGGED = f"""{FILLED},
flagged AS (
  SELECT *,
    CAST(CASE WHEN Withdrawal_amt <> 0 AND Withdrawal_currency IS NULL THEN 1 ELSE 0 END AS INTEGER) AS flag1,
    CAST(CASE WHEN Deposit_amt <> 0 AND Deposit_currency IS NULL THEN 1 ELSE 0 END AS INTEGER) AS flag2
  FROM filled
)"""

CLEAN = f"""{FLAGGED},
clean AS (SELECT {TXN} FROM flagged WHERE Date IS NOT NULL AND flag1 = 0 AND flag2 = 0)"""


def rate_rows(name: str, source: str, date_sql: str, where: str = "TRUE", carry: str = "") -> str:
    """CTEs ``{name}`` (date, base, currency, rate and ``carry``) from rate documents.

    ``source`` must provide ``doc`` (JSON or null) and the ``carry`` column that
    identifies a document, when given; otherwise the date identifies it.
    """
    ident = carry or "date"
    keep = f"{carry}, " if carry else ""
    keep_o = f"o.{carry}, " if carry else ""
    return f"""{name}_objs AS (
  SELECT {keep}{date_sql} AS date,
    CASE WHEN json_type(doc, '$.base') = 'VARCHAR' THEN doc ->> '$.base' END AS base, doc
  FROM {source}
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.rates') = 'OBJECT' AND {where}
),
{name}_entries AS (
  SELECT {keep_o}o.date, o.base, e.key AS currency, CAST(e.value AS DOUBLE) AS rate
  FROM {name}_objs o, json_each(o.doc -> '$.rates') e
  WHERE e.type IN {NUMERIC_JSON}
),
{name} AS (
  SELECT {keep}date, base, currency, rate FROM {name}_entries
  UNION ALL
  SELECT {keep_o}o.date, o.base, o.base, 1.0 FROM {name}_objs o
  WHERE o.base IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {name}_entries e WHERE e.{ident} = o.{ident} AND e.currency = o.base)
)"""


def folder_rates(name: str, folder: str) -> str:
    """CTEs ``{name}``: the rate table of the documents under ``folder``."""
    return f"""{name}_files AS (
  SELECT CAST(try_strptime(regexp_extract(path, '^{folder}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[.]json$', 1), '%Y-%m-%d') AS DATE) AS date,
    CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM rate_files
  WHERE regexp_full_match(path, '{folder}/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[.]json')
),
{rate_rows(name, f"{name}_files", "date", "date IS NOT NULL")}"""


RATES = folder_rates("rates", "exchange_rates")
LEGACY = folder_rates("legacy", "legacy_rates")


def _convert(amount: str, rate: str) -> str:
    return f"CASE WHEN {amount} = 0 THEN 0.0 WHEN {rate} IS NULL OR {rate} = 0 THEN NULL ELSE {amount} / {rate} END"


def processed(source: str = "clean", casefold: bool = False) -> str:
    wkey = "upper(c.Withdrawal_currency)" if casefold else "c.Withdrawal_currency"
    dkey = "upper(c.Deposit_currency)" if casefold else "c.Deposit_currency"
    return f"""processed AS (
  SELECT c.row_id, c.Account_ID, c.Date, c.Transaction_details, c.Chq_no, c.Value_date,
    c.Withdrawal_amt, c.Withdrawal_currency, c.Deposit_amt, c.Deposit_currency, c.Balance_amt,
    w.rate AS Withdrawal_rate, d.rate AS Deposit_rate,
    {_convert("c.Withdrawal_amt", "w.rate")} AS normalized_withdrawal,
    {_convert("c.Deposit_amt", "d.rate")} AS normalized_deposit
  FROM {source} c
  LEFT JOIN rates w ON w.date = c.Date AND w.currency = {wkey}
  LEFT JOIN rates d ON d.date = c.Date AND d.currency = {dkey}
)"""


PROCESSED_COLS = TXN + ", Withdrawal_rate, Deposit_rate, normalized_withdrawal, normalized_deposit"


def _to_target(amount: str, ccy: str, rate: str, target: str) -> str:
    return (
        f"CASE WHEN {amount} = 0 THEN 0.0 WHEN {ccy} = '{target}' THEN {amount} "
        f"WHEN {rate} IS NULL OR {rate} = 0 OR t.rate IS NULL OR t.rate = 0 THEN NULL "
        f"ELSE {amount} / {rate} * t.rate END"
    )


SGD = f"""sgd AS (
  SELECT c.row_id, c.Account_ID, c.Date, c.Withdrawal_amt, c.Withdrawal_currency,
    c.Deposit_amt, c.Deposit_currency, 'SGD' AS target_currency,
    {_to_target("c.Withdrawal_amt", "c.Withdrawal_currency", "w.rate", "SGD")} AS normalized_withdrawal,
    {_to_target("c.Deposit_amt", "c.Deposit_currency", "d.rate", "SGD")} AS normalized_deposit
  FROM clean c
  LEFT JOIN rates w ON w.date = c.Date AND w.currency = c.Withdrawal_currency
  LEFT JOIN rates d ON d.date = c.Date AND d.currency = c.Deposit_currency
  LEFT JOIN rates t ON t.date = c.Date AND t.currency = 'SGD'
)"""

MONTHLY = f"""{CLEAN},
{RATES},
{SGD},
monthly AS (
  SELECT Account_ID, CAST(date_trunc('month', Date) AS DATE) AS month,
    SUM(normalized_withdrawal) AS total_withdrawal, SUM(normalized_deposit) AS total_deposit,
    COUNT(*) AS n_rows,
    COUNT(*) FILTER (WHERE normalized_withdrawal IS NULL OR normalized_deposit IS NULL) AS n_unconverted
  FROM sgd GROUP BY 1, 2
),
averages AS (
  SELECT Account_ID, AVG(total_deposit) AS avg_monthly_deposit, COUNT(total_deposit) AS n_months
  FROM monthly WHERE Account_ID IS NOT NULL GROUP BY 1
)"""

MESSAGES = """msg_docs AS (
  SELECT seq, key, ts, value, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS doc
  FROM rate_messages
),
decoded AS (
  SELECT seq, key, ts, value, doc,
    CASE WHEN json_type(doc, '$.date') = 'VARCHAR'
          AND regexp_full_match(doc ->> '$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(doc ->> '$.date', '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN json_type(doc, '$.base') = 'VARCHAR' THEN doc ->> '$.base' END AS base
  FROM msg_docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.rates') = 'OBJECT'
),
latest AS (
  SELECT date, max(seq) AS seq, arg_max(doc, seq) AS doc, arg_max(base, seq) AS base,
    arg_max(value, seq) AS value
  FROM decoded
  WHERE date IS NOT NULL GROUP BY date
)"""

STREAM_RATES = f"""{MESSAGES},
{rate_rows("stream_base", "latest", "date")},
stream_rates AS (
  SELECT r.date, r.base, r.currency, r.rate, l.seq
  FROM stream_base r JOIN latest l ON l.date = r.date
)"""


def _sql(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


RUN_DATE_FILTER_SQL = f"SELECT {TXN} FROM bank_txns WHERE Date = {RUN_DATE}"
AMOUNT_FILL_SQL = _sql(FILLED, f"SELECT {TXN} FROM filled")
INTEGRITY_FLAGS_SQL = _sql(
    FLAGGED,
    "SELECT row_id, Account_ID, Date, Withdrawal_amt, Withdrawal_currency, Deposit_amt, "
    "Deposit_currency, flag1, flag2 FROM flagged",
)
CLEAN_ROWS_SQL = _sql(CLEAN, f"SELECT {TXN} FROM clean")
REJECTED_ROWS_SQL = _sql(
    FLAGGED,
    f"SELECT {TXN}, flag1, flag2 FROM flagged WHERE Date IS NOT NULL AND (flag1 = 1 OR flag2 = 1)",
)


def _missing(col: str, kind: str, src: str) -> str:
    if kind == "string":
        return f"COUNT(*) FILTER (WHERE {src}.{col} IS NULL OR {src}.{col} IN {MISSING})"
    if kind == "double":
        return f"COUNT(*) FILTER (WHERE {src}.{col} IS NULL OR isnan({src}.{col}))"
    return f"COUNT(*) FILTER (WHERE {src}.{col} IS NULL)"


_KINDS = {
    "row_id": "long", "Account_ID": "long", "Date": "date", "Transaction_details": "string",
    "Chq_no": "string", "Value_date": "string", "Withdrawal_amt": "double",
    "Withdrawal_currency": "string", "Deposit_amt": "double", "Deposit_currency": "string",
    "Balance_amt": "double",
}
NULL_PROFILE_SQL = _sql(
    FILLED,
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, "
        f"(SELECT {_missing(c, k, 'bank_txns')} FROM bank_txns) AS nulls_before, "
        f"(SELECT {_missing(c, k, 'filled')} FROM filled) AS nulls_after"
        for c, k in _KINDS.items()
    ),
)
CALENDAR_COLUMNS_SQL = _sql(
    CLEAN,
    f"SELECT {TXN}, CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, "
    "CAST(day(Date) AS INTEGER) AS Day FROM clean",
)
VALUE_DATES_SQL = """WITH parsed AS (
  SELECT row_id, Date, Value_date,
    COALESCE(
      CASE WHEN regexp_full_match(Value_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(Value_date, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(Value_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN CAST(try_strptime(Value_date, '%d-%m-%Y') AS DATE) END) AS parsed_value_date
  FROM bank_txns
)
SELECT row_id, Date, Value_date, parsed_value_date,
  CAST(parsed_value_date - Date AS INTEGER) AS value_lag_days,
  strftime(Date, '%d.%m.%y') AS short_date
FROM parsed"""
DAILY_QUALITY_SUMMARY_SQL = _sql(
    FLAGGED,
    """SELECT Date, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE flag1 = 0 AND flag2 = 0) AS n_clean,
  COUNT(*) FILTER (WHERE flag1 = 1 AND flag2 = 0) AS n_withdrawal_only,
  COUNT(*) FILTER (WHERE flag1 = 0 AND flag2 = 1) AS n_deposit_only,
  COUNT(*) FILTER (WHERE flag1 = 1 AND flag2 = 1) AS n_both,
  (COUNT(*) - COUNT(*) FILTER (WHERE flag1 = 0 AND flag2 = 0)) / COUNT(*) AS reject_share
FROM flagged GROUP BY Date""",
)
REPEATED_TRANSACTION_GROUPS_SQL = """SELECT MIN(row_id) AS first_row_id, MAX(row_id) AS last_row_id, COUNT(*) AS n_rows,
  Account_ID, Date
FROM bank_txns
GROUP BY Account_ID, Date, Transaction_details, Chq_no, Value_date, Withdrawal_amt,
  Withdrawal_currency, Deposit_amt, Deposit_currency, Balance_amt
HAVING COUNT(*) >= 2"""
STAGE_PREVIEW_SQL = _sql(CLEAN, f"SELECT {TXN} FROM clean ORDER BY row_id LIMIT 20")
LEGS = """legs AS (
  SELECT row_id, Date, 'withdrawal' AS leg, Withdrawal_currency AS currency, Withdrawal_amt AS amount
  FROM clean
  UNION ALL
  SELECT row_id, Date, 'deposit', Deposit_currency, Deposit_amt FROM clean
)"""
MONTHLY_CURRENCY_MIX_SQL = _sql(
    f"{CLEAN},\n{LEGS}",
    """SELECT CAST(date_trunc('month', Date) AS DATE) AS month, leg, currency, COUNT(*) AS n_legs,
  SUM(amount) AS total_amount
FROM legs WHERE amount <> 0 GROUP BY 1, 2, 3""",
)

# --- rates ----------------------------------------------------------------

RATE_HISTORY_SCAN_SQL = _sql(RATES, "SELECT date, base, currency, rate FROM rates")
RATE_DAY_SCAN_SQL = _sql(RATES, f"SELECT date, base, currency, rate FROM rates WHERE date = {RUN_DATE}")
LEGACY_RATE_SCAN_SQL = _sql(LEGACY, "SELECT date, base, currency, rate FROM legacy")

RATE_FILE_AUDIT_SQL = f"""WITH objs AS (
  SELECT path, modified, body,
    CAST(try_strptime(regexp_extract(path, '^exchange_rates/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[.]json$', 1), '%Y-%m-%d') AS DATE) AS date
  FROM rate_files WHERE starts_with(path, 'exchange_rates/')
),
p AS (
  SELECT path, modified, date, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM objs
),
o AS (
  SELECT path, modified, date, doc,
    CASE WHEN json_type(doc, '$.base') = 'VARCHAR' THEN doc ->> '$.base' END AS base
  FROM p WHERE date IS NOT NULL AND json_type(doc) = 'OBJECT'
),
with_rates AS (SELECT * FROM o WHERE json_type(doc, '$.rates') = 'OBJECT'),
bad AS (
  SELECT DISTINCT w.path FROM with_rates w, json_each(w.doc -> '$.rates') e
  WHERE e.type NOT IN {NUMERIC_JSON}
     OR CASE WHEN e.type IN {NUMERIC_JSON} THEN CAST(e.value AS DOUBLE) END <= 0
)
SELECT path, 'name' AS reason, modified FROM p WHERE date IS NULL
UNION ALL
SELECT path, 'parse', modified FROM p
WHERE date IS NOT NULL AND (doc IS NULL OR json_type(doc) <> 'OBJECT')
UNION ALL
SELECT path, 'no_rates', modified FROM o WHERE COALESCE(json_type(doc, '$.rates'), '') <> 'OBJECT'
UNION ALL
SELECT path, 'date_mismatch', modified FROM o
WHERE json_type(doc, '$.date') = 'VARCHAR' AND doc ->> '$.date' <> strftime(date, '%Y-%m-%d')
UNION ALL
SELECT path, 'bad_rate', modified FROM with_rates WHERE path IN (SELECT path FROM bad)
UNION ALL
SELECT path, 'no_base', modified FROM with_rates
WHERE base IS NULL OR NOT list_contains(json_keys(doc, '$.rates'), base)"""

RATE_CALENDAR_GAPS_SQL = _sql(
    RATES + """,
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)
),
missing AS (SELECT date FROM days WHERE date NOT IN (SELECT date FROM rates)),
numbered AS (
  SELECT date, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS grp FROM missing
)""",
    """SELECT date, MIN(date) OVER (PARTITION BY grp) AS gap_start,
  CAST(COUNT(*) OVER (PARTITION BY grp) AS INTEGER) AS gap_days
FROM numbered""",
)

MIXED_BASE_GUARD_SQL = _sql(
    f"{RATES},\n{LEGACY}," + """
tagged AS (
  SELECT date, base, currency, rate, 'exchange_rates' AS source, 0 AS priority FROM rates
  UNION ALL
  SELECT date, base, currency, rate, 'legacy_rates', 1 FROM legacy
),
target AS (
  SELECT date, source, rate AS target_rate,
    (CASE WHEN base = 'USD' THEN 0 ELSE 2 END) + priority AS rank_key
  FROM tagged WHERE currency = 'USD' AND rate > 0
),
winner AS (
  SELECT date, arg_min(source, rank_key) AS source, arg_min(target_rate, rank_key) AS target_rate
  FROM target GROUP BY date
)""",
    """SELECT t.date, t.currency, t.rate / w.target_rate AS rate, t.source
FROM tagged t JOIN winner w ON w.date = t.date AND w.source = t.source""",
)

# --- conversion -----------------------------------------------------------

_LOOKUP = f"""{CLEAN},
{RATES}"""
WITHDRAWAL_RATE_LOOKUP_SQL = _sql(
    _LOOKUP,
    f"""SELECT c.*, w.rate AS Withdrawal_rate FROM clean c
LEFT JOIN rates w ON w.date = c.Date AND w.currency = c.Withdrawal_currency""",
)
DEPOSIT_RATE_LOOKUP_SQL = _sql(
    _LOOKUP,
    f"""SELECT c.*, d.rate AS Deposit_rate FROM clean c
LEFT JOIN rates d ON d.date = c.Date AND d.currency = c.Deposit_currency""",
)
NORMALIZE_TO_BASE_SQL = _sql(f"{_LOOKUP},\n{processed()}", f"SELECT {PROCESSED_COLS} FROM processed")
CASEFOLD_NORMALIZATION_SQL = _sql(
    f"{_LOOKUP},\n{processed(casefold=True)}",
    "SELECT row_id, Date, Withdrawal_amt, Withdrawal_currency, Deposit_amt, Deposit_currency, "
    "Withdrawal_rate, Deposit_rate, normalized_withdrawal, normalized_deposit FROM processed",
)
CONVERT_TO_TARGET_SQL = _sql(f"{_LOOKUP},\n{SGD}", "SELECT * FROM sgd")
MISSING_RATE_AUDIT_SQL = _sql(
    f"{_LOOKUP},\n{LEGS}",
    """SELECT l.row_id, l.leg, l.Date, l.currency, l.amount FROM legs l
WHERE l.amount <> 0 AND NOT EXISTS (
  SELECT 1 FROM rates r WHERE r.date = l.Date AND r.currency = l.currency AND r.rate > 0)""",
)
LEGACY_SGD_CONVERSION_SQL = _sql(
    f"{CLEAN},\n{LEGACY}",
    f"""SELECT c.row_id, c.Date, c.Withdrawal_amt, c.Withdrawal_currency, c.Deposit_amt, c.Deposit_currency,
  {_convert("c.Withdrawal_amt", "w.rate")} AS sgd_withdrawal,
  {_convert("c.Deposit_amt", "d.rate")} AS sgd_deposit
FROM clean c
LEFT JOIN legacy w ON w.date = c.Date AND w.currency = c.Withdrawal_currency
LEFT JOIN legacy d ON d.date = c.Date AND d.currency = c.Deposit_currency
WHERE c.Date IN (SELECT date FROM legacy)""",
)

UNCONVERTED_BY_CURRENCY_SQL = _sql(
    f"{_LOOKUP},\n{LEGS}",
    """SELECT l.leg, l.currency, COUNT(*) AS n_legs, COUNT(DISTINCT l.Date) AS n_days,
  SUM(l.amount) AS total_amount
FROM legs l
WHERE l.amount <> 0 AND NOT EXISTS (
  SELECT 1 FROM rates r WHERE r.date = l.Date AND r.currency = l.currency AND r.rate > 0)
GROUP BY l.leg, l.currency""",
)
REWRITTEN_RATE_FILES_SQL = """SELECT path, date, modified, CAST(CAST(modified AS DATE) - date AS INTEGER) AS days_late
FROM (
  SELECT path, modified,
    CAST(try_strptime(regexp_extract(path, '^exchange_rates/([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$', 1), '%Y-%m-%d') AS DATE) AS date
  FROM rate_files WHERE starts_with(path, 'exchange_rates/')
)
WHERE date IS NOT NULL AND CAST(modified AS DATE) - date >= 7"""

# --- reports --------------------------------------------------------------


def _monthly_leg(normalized: str, total: str) -> str:
    return _sql(
        f"{CLEAN},\n{RATES},\n{SGD}",
        f"""SELECT CAST(date_trunc('month', Date) AS DATE) AS month, SUM({normalized}) AS {total},
  COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE {normalized} IS NULL) AS n_unconverted
FROM sgd GROUP BY 1""",
    )


MONTHLY_WITHDRAWAL_TOTAL_SQL = _monthly_leg("normalized_withdrawal", "total_withdrawal")
MONTHLY_DEPOSIT_TOTAL_SQL = _monthly_leg("normalized_deposit", "total_deposit")
ACCOUNT_MONTHLY_TOTALS_SQL = _sql(MONTHLY, "SELECT * FROM monthly")
AVG_MONTHLY_DEPOSIT_SQL = _sql(MONTHLY, "SELECT * FROM averages")
TOP_ACCOUNTS_SQL = _sql(
    MONTHLY,
    """SELECT CAST(rank AS INTEGER) AS rank, Account_ID, avg_monthly_deposit, n_months FROM (
  SELECT row_number() OVER (ORDER BY avg_monthly_deposit DESC, Account_ID) AS rank, *
  FROM averages WHERE avg_monthly_deposit IS NOT NULL
) WHERE rank <= 10""",
)
DAILY_WITHDRAWAL_RANKING_SQL = _sql(
    f"{_LOOKUP},\n{processed()}",
    f"""SELECT row_number() OVER (ORDER BY normalized_withdrawal DESC NULLS LAST, row_id) AS position,
  {PROCESSED_COLS}
FROM processed WHERE Date = {RUN_DATE}""",
)

# --- messages and stream --------------------------------------------------

RATE_FLATTEN_SQL = _sql(
    f"""{MESSAGES},
per_seq AS (
  SELECT seq, MIN(ts) AS ts, any_value(date) AS date, any_value(doc) AS doc
  FROM decoded WHERE date IS NOT NULL GROUP BY seq
),
{rate_rows("revisions", "per_seq", "date", carry="seq")}""",
    """SELECT r.seq, r.date, r.base, r.currency, r.rate, p.ts
FROM revisions r JOIN per_seq p ON p.seq = r.seq""",
)
LATE_RATE_CORRECTIONS_SQL = _sql(
    f"""{MESSAGES},
revs AS (
  SELECT seq, any_value(date) AS date, MIN(ts) AS ts FROM decoded WHERE date IS NOT NULL GROUP BY seq
),
flagged AS (SELECT *, ts >= CAST(date + INTERVAL 2 DAY AS TIMESTAMP) AS late FROM revs)""",
    """SELECT date, COUNT(*) AS n_revisions, COUNT(*) FILTER (WHERE late) AS n_late,
  MIN(ts) FILTER (WHERE late) AS first_late_ts, MAX(seq) AS newest_seq, arg_max(late, seq) AS newest_is_late
FROM flagged GROUP BY date HAVING COUNT(*) FILTER (WHERE late) > 0""",
)
RATE_REVISION_DRIFT_SQL = _sql(
    f"""{MESSAGES},
per_seq AS (
  SELECT seq, MIN(ts) AS ts, any_value(date) AS date, any_value(doc) AS doc
  FROM decoded WHERE date IS NOT NULL GROUP BY seq
),
{rate_rows("revisions", "per_seq", "date", carry="seq")}""",
    """SELECT date, currency, COUNT(*) AS n_revisions, arg_min(rate, seq) AS first_rate,
  arg_max(rate, seq) AS newest_rate,
  CASE WHEN arg_min(rate, seq) = 0 THEN NULL
       ELSE (arg_max(rate, seq) - arg_min(rate, seq)) / arg_min(rate, seq) END AS rel_change
FROM revisions GROUP BY date, currency HAVING COUNT(*) >= 2""",
)
STREAM_RATE_TABLE_SQL = _sql(STREAM_RATES, "SELECT date, base, currency, rate, seq FROM stream_rates")
STREAM_VS_FILES_RATE_DIFF_SQL = _sql(
    f"{STREAM_RATES},\n{RATES}",
    """SELECT * FROM (
  SELECT s.date, s.currency, s.rate AS stream_rate, f.rate AS file_rate,
    CASE WHEN f.rate IS NULL THEN 'missing_in_files'
         WHEN f.rate = 0 OR abs(s.rate - f.rate) > 1e-9 * abs(f.rate) THEN 'different' END AS status
  FROM stream_rates s LEFT JOIN rates f ON f.date = s.date AND f.currency = s.currency
) WHERE status IS NOT NULL""",
)

# --- sinks, tables and jobs: the stored rows read back --------------------

DAILY_VALIDATION_SQL = _sql(
    FLAGGED,
    f"""SELECT row_id, flag1, flag2,
  CASE WHEN flag1 = 1 OR flag2 = 1 THEN 'rejected' ELSE 'clean' END AS outcome
FROM flagged WHERE Date = {RUN_DATE}""",
)
REJECT_SINK_SQL = _sql(
    FLAGGED,
    f"SELECT {TXN}, flag1, flag2 FROM flagged WHERE Date = {RUN_DATE} AND (flag1 = 1 OR flag2 = 1)",
)
CLEAN_STAGING_SINK_SQL = _sql(CLEAN, f"SELECT {TXN} FROM clean WHERE Date = {RUN_DATE}")
INCREMENTAL_PARTITION_LOAD_SQL = CLEAN_STAGING_SINK_SQL
_CAL = "CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month, CAST(day(Date) AS INTEGER) AS Day"
BRONZE_INGEST_SQL = _sql(CLEAN, f"SELECT {TXN}, {_CAL} FROM clean WHERE Date = {RUN_DATE}")
BRONZE_APPEND_SQL = _sql(
    CLEAN,
    f"SELECT {TXN}, {_CAL} FROM clean, (VALUES (1), (2)) copies(n) WHERE Date = {RUN_DATE}",
)
BRONZE_PARTITION_REGISTER_SQL = _sql(
    CLEAN,
    f"SELECT {TXN}, {_CAL} FROM clean WHERE Date IN ({RUN_DATE}, DATE '2024-11-30')",
)
BRONZE_SCAN_SQL = CALENDAR_COLUMNS_SQL
FULL_HISTORY_NORMALIZATION_SQL = NORMALIZE_TO_BASE_SQL
PROCESSED_OVERWRITE_SQL = NORMALIZE_TO_BASE_SQL
DATE_RANGE_RERUN_SQL = NORMALIZE_TO_BASE_SQL
PROCESSED_TABLE_PUBLISH_SQL = NORMALIZE_TO_BASE_SQL
DAILY_NORMALIZATION_SQL = _sql(
    f"{_LOOKUP},\n{processed()}", f"SELECT {PROCESSED_COLS} FROM processed WHERE Date = {RUN_DATE}"
)

# Query name -> statement stating its result.
BY_QUERY = {
    "run_date_filter": RUN_DATE_FILTER_SQL,
    "amount_fill": AMOUNT_FILL_SQL,
    "integrity_flags": INTEGRITY_FLAGS_SQL,
    "clean_rows": CLEAN_ROWS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "daily_quality_summary": DAILY_QUALITY_SUMMARY_SQL,
    "repeated_transaction_groups": REPEATED_TRANSACTION_GROUPS_SQL,
    "stage_preview": STAGE_PREVIEW_SQL,
    "monthly_currency_mix": MONTHLY_CURRENCY_MIX_SQL,
    "rate_history_scan": RATE_HISTORY_SCAN_SQL,
    "rate_day_scan": RATE_DAY_SCAN_SQL,
    "legacy_rate_scan": LEGACY_RATE_SCAN_SQL,
    "rate_file_audit": RATE_FILE_AUDIT_SQL,
    "rate_calendar_gaps": RATE_CALENDAR_GAPS_SQL,
    "mixed_base_guard": MIXED_BASE_GUARD_SQL,
    "withdrawal_rate_lookup": WITHDRAWAL_RATE_LOOKUP_SQL,
    "deposit_rate_lookup": DEPOSIT_RATE_LOOKUP_SQL,
    "normalize_to_base": NORMALIZE_TO_BASE_SQL,
    "casefold_normalization": CASEFOLD_NORMALIZATION_SQL,
    "convert_to_target": CONVERT_TO_TARGET_SQL,
    "missing_rate_audit": MISSING_RATE_AUDIT_SQL,
    "legacy_sgd_conversion": LEGACY_SGD_CONVERSION_SQL,
    "monthly_withdrawal_total": MONTHLY_WITHDRAWAL_TOTAL_SQL,
    "monthly_deposit_total": MONTHLY_DEPOSIT_TOTAL_SQL,
    "account_monthly_totals": ACCOUNT_MONTHLY_TOTALS_SQL,
    "avg_monthly_deposit": AVG_MONTHLY_DEPOSIT_SQL,
    "top_accounts": TOP_ACCOUNTS_SQL,
    "daily_withdrawal_ranking": DAILY_WITHDRAWAL_RANKING_SQL,
    "rate_flatten": RATE_FLATTEN_SQL,
    "stream_rate_table": STREAM_RATE_TABLE_SQL,
    "late_rate_corrections": LATE_RATE_CORRECTIONS_SQL,
    "unconverted_by_currency": UNCONVERTED_BY_CURRENCY_SQL,
    "rewritten_rate_files": REWRITTEN_RATE_FILES_SQL,
    "rate_revision_drift": RATE_REVISION_DRIFT_SQL,
    "stream_vs_files_rate_diff": STREAM_VS_FILES_RATE_DIFF_SQL,
}
