"""Missing-value texts: tokens that stand for a missing cell in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxledger.schema import MISSING_TEXTS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when a string is null or exactly one of the missing-value texts."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TEXTS)


def null_if_missing(c: Column | str) -> Column:
    """The string itself, or null when it is a missing-value text."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TEXTS), c)
