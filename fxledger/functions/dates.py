"""Date parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def iso_date(c: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def value_date(c: Column) -> Column:
    """A value date written either as yyyy-MM-dd or day first as dd-MM-yyyy.

    Each form must match exactly and name a real calendar date; anything else,
    slashes and impossible days included, is null.
    """
    return F.coalesce(
        iso_date(c),
        F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd-MM-yyyy")),
    )


def short_date(c: Column) -> Column:
    """A date rendered as dd.MM.yy, such as 29.11.24."""
    return F.date_format(c, "dd.MM.yy")


def month_start(c: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(c, "month")
