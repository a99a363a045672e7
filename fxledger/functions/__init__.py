"""Column-level building blocks: every function returns a Spark ``Column``.

They stay inside whole-stage code generation: no Python UDFs.
"""

from fxledger.functions.dates import iso_date, month_start, short_date, value_date
from fxledger.functions.documents import rate_document
from fxledger.functions.missing import is_missing_text, null_if_missing

__all__ = [
    "iso_date",
    "is_missing_text",
    "month_start",
    "null_if_missing",
    "rate_document",
    "short_date",
    "value_date",
]
