"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The row's fold, from 0 to folds - 1: the CRC-32 of the key's text, modulo folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def bounded_sample(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """About ``max_rows`` of the rows at most, chosen by a hash of ``key``; all, if they are fewer."""
    share = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
