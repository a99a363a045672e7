"""Sinks and table maintenance.

- CSV sinks write a header and no row index, keep text exactly (no trimming,
  RFC 4180 quote doubling) and write nulls as empty cells.
- Partitioned Parquet stores are written with *dynamic* partition overwrite,
  so writing some dates replaces exactly those partitions and leaves every
  other date in place; a plain append mode is kept for sources that deliver
  each row once.
- Before a partitioned write the rows are rebalanced on the partition columns:
  each partition value lands in few files, and adaptive execution splits a hot
  value (a month end, a busy day) over several tasks.
- A partition whose rows have all gone is cleared through its catalog table
  with a static ``INSERT OVERWRITE ... PARTITION`` of no rows, because a dynamic
  overwrite with no rows for a value leaves the old files in place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    """Write headered CSV; with ``partition_by``, one folder per value, replacing
    only the values present in ``df``."""
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rows.write.options(**CSV_OPTIONS).mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


# On read, an unquoted empty cell is a null and a quoted "" an empty text.  The
# reader reports unquoted empty cells as its null marker, so the marker is set
# to a character that never occurs in the data instead of the empty text.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str], mode: str = "replace"
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    ``mode='replace'`` overwrites only the partitions present in ``df``;
    ``mode='append'`` adds files and never removes any.
    """
    balanced = df.hint("rebalance", *partition_by)
    writer = balanced.write.partitionBy(*partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.parquet(root)


def ensure_store(spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Create a Parquet store without rows if there is none, so that it can be read."""
    spark.createDataFrame([], schema).write.partitionBy(*partition_by).mode("append").parquet(root)


def replace_dates(df: DataFrame, root: str, schema: T.StructType, dates: Iterable[dt.date]) -> None:
    """Make ``df`` all that the store at ``root`` holds of ``dates``; other dates keep their files.

    The store is Parquet partitioned by Date.  Dates that ``df`` has no rows for are emptied.
    """
    gone = set(dates) - _dates_of(df, dates)
    write_partitions(df, root, ["Date"])
    stale = _dates_of(df.sparkSession.read.schema(schema).parquet(root), gone)
    columns = T.StructType([f for f in schema if f.name != "Date"])
    for date in sorted(stale):
        folder = partition_folder(root, {"Date": date})
        df.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(folder)


def _dates_of(df: DataFrame, dates: Iterable[dt.date]) -> set[dt.date]:
    """Which of ``dates`` have rows."""
    return {row["Date"] for row in df.where(df["Date"].isin(list(dates))).select("Date").distinct().collect()}


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned store; partition columns come from the folder names,
    typed by ``schema``."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def quote_name(name: str) -> str:
    """A table name quoted part by part for SQL (``db.table`` -> ```db`.`table```)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def create_external_table(
    spark: SparkSession,
    name: str,
    root: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Define a catalog table over a folder if absent.  Its partitions must
    then be registered before their rows are visible by name."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({_ddl(schema)}) USING {fmt}{opts} "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{_sql_text(root)}'"
    )


def _sql_text(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")


def _literal(v: object) -> str:
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, str):
        return f"'{_sql_text(v)}'"
    return str(v)


def partition_spec(values: dict[str, object]) -> str:
    return ", ".join(f"{k} = {_literal(v)}" for k, v in values.items())


def partition_folder(root: str, values: dict[str, object]) -> str:
    parts = "/".join(f"{k}={v.isoformat() if isinstance(v, dt.date) else v}" for k, v in values.items())
    return f"{root.rstrip('/')}/{parts}"


def register_partitions(
    spark: SparkSession, table: str, root: str, specs: Iterable[dict[str, object]]
) -> None:
    """Add each partition to ``table`` only if it is not registered yet.

    The partition folder is derived from the same column names as the spec,
    so registration and written folders cannot disagree.
    """
    clauses = [
        f"PARTITION ({partition_spec(s)}) LOCATION '{_sql_text(partition_folder(root, s))}'"
        for s in specs
    ]
    if clauses:
        spark.sql(f"ALTER TABLE {quote_name(table)} ADD IF NOT EXISTS " + " ".join(clauses))


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder present under the table's location."""
    spark.catalog.recoverPartitions(table)


def registered_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition values of a table (one small row per registered partition)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {quote_name(table)}").collect():
        out.append(dict(kv.split("=", 1) for kv in row[0].split("/")))
    return out


def clear_partitions(
    spark: SparkSession, table: str, schema: T.StructType, specs: Iterable[dict[str, object]]
) -> None:
    """Replace each given partition of ``table`` with no rows."""
    specs = list(specs)
    if not specs:
        return
    part_cols = set(specs[0])
    data_fields = [f for f in schema if f.name not in part_cols]
    view = f"empty_rows_{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([], T.StructType(data_fields)).createOrReplaceTempView(view)
    cols = ", ".join(f"`{f.name}`" for f in data_fields)
    for spec in specs:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION ({partition_spec(spec)}) "
            f"SELECT {cols} FROM {view}"
        )
    spark.catalog.dropTempView(view)
