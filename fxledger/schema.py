"""Column names, fixed schemas and shared constants of the ledger tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten columns of the raw transaction file, in file order.
FEED_COLUMNS = (
    "Account_ID",
    "Date",
    "Transaction_details",
    "Chq_no",
    "Value_date",
    "Withdrawal_amt",
    "Withdrawal_currency",
    "Deposit_amt",
    "Deposit_currency",
    "Balance_amt",
)

# A transaction row: the feed columns behind a unique row number.
TXN_COLUMNS = ("row_id",) + FEED_COLUMNS

AMOUNT_COLUMNS = ("Withdrawal_amt", "Deposit_amt")
CURRENCY_COLUMNS = ("Withdrawal_currency", "Deposit_currency")
CALENDAR_COLUMNS = ("Year", "Month", "Day")
FLAG_COLUMNS = ("flag1", "flag2")

_FEED_TYPES = {
    "Account_ID": T.LongType(),
    "Date": T.DateType(),
    "Transaction_details": T.StringType(),
    "Chq_no": T.StringType(),
    "Value_date": T.StringType(),
    "Withdrawal_amt": T.DoubleType(),
    "Withdrawal_currency": T.StringType(),
    "Deposit_amt": T.DoubleType(),
    "Deposit_currency": T.StringType(),
    "Balance_amt": T.DoubleType(),
}


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TXN_SCHEMA = struct_of([("row_id", T.LongType())] + [(c, _FEED_TYPES[c]) for c in FEED_COLUMNS])
FEED_SCHEMA = struct_of([(c, _FEED_TYPES[c]) for c in FEED_COLUMNS])
REJECTED_SCHEMA = struct_of(
    [(f.name, f.dataType) for f in TXN_SCHEMA] + [(c, T.IntegerType()) for c in FLAG_COLUMNS]
)
BRONZE_SCHEMA = struct_of(
    [(f.name, f.dataType) for f in TXN_SCHEMA] + [(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
)
PROCESSED_COLUMNS = TXN_COLUMNS + (
    "Withdrawal_rate",
    "Deposit_rate",
    "normalized_withdrawal",
    "normalized_deposit",
)
PROCESSED_SCHEMA = struct_of(
    [(f.name, f.dataType) for f in TXN_SCHEMA]
    + [(c, T.DoubleType()) for c in PROCESSED_COLUMNS[len(TXN_COLUMNS):]]
)

FEED_LINES_SCHEMA = struct_of(
    [("file_name", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())]
)
FEED_RESENDS_SCHEMA = struct_of(
    [
        ("file_name", T.StringType()),
        ("sent", T.TimestampNTZType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
    ]
)
# Answers of a rate service: a day is closed once it needs no further request.
SERVICE_ANSWERS_SCHEMA = struct_of(
    [
        ("request", T.LongType()),
        ("status", T.LongType()),
        ("body", T.StringType()),
        ("closed", T.BooleanType()),
        ("asked", T.BooleanType()),
        ("date", T.DateType()),
    ]
)
POSTINGS_SCHEMA = struct_of(
    [("posting_id", T.LongType()), ("Account_ID", T.LongType()), ("Date", T.DateType())]
    + [(c, T.DoubleType()) for c in ("Withdrawal_amt", "Deposit_amt", "Balance_amt")]
)
RATE_OBJECTS_SCHEMA = struct_of(
    [("path", T.StringType()), ("body", T.StringType()), ("modified", T.TimestampNTZType())]
)
RATE_MESSAGES_SCHEMA = struct_of(
    [
        ("key", T.StringType()),
        ("value", T.StringType()),
        ("seq", T.LongType()),
        ("ts", T.TimestampNTZType()),
    ]
)
RATE_TABLE_SCHEMA = struct_of(
    [
        ("date", T.DateType()),
        ("base", T.StringType()),
        ("currency", T.StringType()),
        ("rate", T.DoubleType()),
    ]
)

# Missing-value texts: the tokens that pandas' CSV reader reads as a missing
# value by default.  Feeds written through pandas carry them, so a currency or
# cell equal to one of these (case and spaces count) is treated as missing.
MISSING_TEXTS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Folder prefixes of the landed rate documents: the daily USD-based documents
# and the older SGD-based ones.
RATES_FOLDER = "exchange_rates"
LEGACY_RATES_FOLDER = "legacy_rates"


@dataclass(frozen=True)
class Leg:
    """One money leg of a transaction row and the names of its derived columns."""

    name: str
    amount: str
    currency: str
    rate: str
    normalized: str
    flag: str


WITHDRAWAL = Leg(
    "withdrawal",
    "Withdrawal_amt",
    "Withdrawal_currency",
    "Withdrawal_rate",
    "normalized_withdrawal",
    "flag1",
)
DEPOSIT = Leg(
    "deposit", "Deposit_amt", "Deposit_currency", "Deposit_rate", "normalized_deposit", "flag2"
)
LEGS = (WITHDRAWAL, DEPOSIT)
