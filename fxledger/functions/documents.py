"""Decoding of exchange-rate documents.

A rate document is a JSON object with ``base`` (text), usually ``date`` (text)
and ``rates``, an object from currency code to units of that currency per one
unit of ``base``.  Bodies are parsed once into a VARIANT so that every value's
JSON type is known; the result is the fixed document schema

    STRUCT<is_object BOOLEAN, base STRING, date_text STRING,
           rates MAP<STRING, DOUBLE>, raw_rates MAP<STRING, VARIANT>>

``rates`` holds only the entries whose value is a JSON number (integers become
doubles); null and non-number entries are left out of it but stay visible in
``raw_rates`` for auditing.  ``rates`` is null when the document has no
``rates`` object.  Bodies that are not JSON give a null ``is_object``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that hold a JSON number.
NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"


def is_json_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(NUMERIC_VARIANT_TYPES), F.lit(False))


def _text_field(doc: Column, path: str) -> Column:
    field = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def rate_document(body: Column) -> Column:
    """Parse a rate document body into the fixed document struct described above."""
    doc = F.try_parse_json(body)
    as_object = F.try_variant_get(doc, "$", "map<string,variant>")
    raw_rates = F.try_variant_get(doc, "$.rates", "map<string,variant>")
    numeric = F.map_filter(raw_rates, lambda k, v: is_json_number(v))
    rates = F.transform_values(numeric, lambda k, v: F.variant_get(v, "$", "double"))
    return F.struct(
        as_object.isNotNull().alias("is_object"),
        _text_field(doc, "$.base").alias("base"),
        _text_field(doc, "$.date").alias("date_text"),
        rates.alias("rates"),
        raw_rates.alias("raw_rates"),
    )


def with_base_entry(rates: Column, base: Column) -> Column:
    """Add ``base -> 1.0`` when the rates hold no numeric entry for their own base."""
    lacks_base = base.isNotNull() & ~F.coalesce(
        F.array_contains(F.map_keys(rates), base), F.lit(False)
    )
    return F.when(
        rates.isNotNull() & lacks_base, F.map_concat(rates, F.create_map(base, F.lit(1.0)))
    ).otherwise(rates)
