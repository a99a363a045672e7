"""A plain-Python statement of the drop-file rules, to check the Spark parser against."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import defaultdict

from fxledger.schema import FEED_COLUMNS, MISSING_TEXTS

HEADER = ",".join(FEED_COLUMNS)


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"-?[0-9]+", text) else None


def _dec(text):
    return float(text) if text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parse(lines):
    """(rows, malformed, indexed_rows) from (file_name, line_no, line) triples."""
    files = defaultdict(list)
    for f, n, line in lines:
        files[f].append((n, line))
    rows, malformed, indexed_rows = [], [], []
    for f, items in files.items():
        items.sort()
        header = items[0][1]
        if header.startswith("\ufeff"):
            header = header[1:]
        if header.endswith("\r"):
            header = header[:-1]
        indexed = header.startswith(",")
        if header not in (HEADER, "," + HEADER):
            malformed.append((f, 1, items[0][1], "header"))
            continue
        for n, raw in items[1:]:
            text = raw[:-1] if raw.endswith("\r") else raw
            if text == "" or text == header:
                continue
            fields = next(csv.reader([text]))
            index = None
            if indexed:
                index, fields = fields[0], fields[1:]
            if len(fields) != len(FEED_COLUMNS):
                malformed.append((f, n, raw, "field_count"))
                continue
            cells = dict(zip(FEED_COLUMNS, [None if c in MISSING_TEXTS else c for c in fields]))
            typed = (
                _int(cells["Account_ID"]),
                _date(cells["Date"]),
                cells["Transaction_details"],
                cells["Chq_no"],
                cells["Value_date"],
                _dec(cells["Withdrawal_amt"]),
                cells["Withdrawal_currency"],
                _dec(cells["Deposit_amt"]),
                cells["Deposit_currency"],
                _dec(cells["Balance_amt"]),
            )
            rows.append((f, n, *typed))
            if indexed:
                indexed_rows.append((f, n, _int(index), *typed))
            bad_number = any(
                cells[c] is not None and _int(cells[c]) is None for c in ("Account_ID",)
            ) or any(
                cells[c] is not None and _dec(cells[c]) is None
                for c in ("Withdrawal_amt", "Deposit_amt", "Balance_amt")
            )
            if typed[1] is None:
                malformed.append((f, n, raw, "date"))
            elif bad_number:
                malformed.append((f, n, raw, "number"))
    return rows, malformed, indexed_rows
