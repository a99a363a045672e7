"""Rate tables from rate documents.

The rate table has one row per (date, currency): ``rate`` units of
``currency`` per one unit of ``base``.  Dates of landed documents come from the
object path, never from the payload.  When a document has no numeric entry
for its own base, a ``base -> 1.0`` row is added so that base-currency amounts
convert.  A missing day never borrows another day's rates.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from fxledger.functions.dates import iso_date
from fxledger.functions.documents import is_json_number, rate_document, with_base_entry
from fxledger.schema import LEGACY_RATES_FOLDER, RATES_FOLDER

log = logging.getLogger(__name__)


def document_path_pattern(folder: str) -> str:
    return rf"^{folder}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.json$"


def path_date(path: Column, folder: str) -> Column:
    """The date named by a document path ``<folder>/yyyy-MM-dd.json``, else null."""
    return iso_date(F.regexp_extract(path, document_path_pattern(folder), 1))


def document_path(folder: str, day: dt.date | str) -> str:
    return f"{folder}/{day}.json"


def landed_documents(objects: DataFrame, folder: str = RATES_FOLDER) -> DataFrame:
    """Objects named ``<folder>/<real date>.json``: (path, date, doc, modified)."""
    dated = objects.where(F.col("path").startswith(folder + "/")).withColumn(
        "date", path_date(F.col("path"), folder)
    )
    return dated.where(F.col("date").isNotNull()).select(
        "path", "date", rate_document(F.col("body")).alias("doc"), "modified"
    )


def flatten_rates(docs: DataFrame, date_col: str = "date", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per numeric rates entry of each document, plus the base row.

    Documents without a rates object add no rows.
    """
    rates = with_base_entry(F.col("doc.rates"), F.col("doc.base"))
    return docs.select(
        *keep,
        F.col(date_col).alias("date"),
        F.col("doc.base").alias("base"),
        F.explode(rates).alias("currency", "rate"),
    )


def rate_table(
    objects: DataFrame, folder: str = RATES_FOLDER, observation: Observation | None = None
) -> DataFrame:
    """The rate table (date, base, currency, rate) of every landed document of a folder.

    With ``observation``, the number of documents read and of those that add
    no rows is recorded when the result is first computed.
    """
    docs = landed_documents(objects, folder)
    if observation is not None:
        docs = docs.observe(
            observation,
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("doc.rates").isNull()).alias("documents_without_rows"),
        )
    return flatten_rates(docs)


def counted_rate_table(objects: DataFrame, folder: str = RATES_FOLDER) -> tuple[DataFrame, dict]:
    """The rate table, materialized once, with the counts of documents read and
    of documents that add no rows (logged as well)."""
    seen = Observation(f"rate_documents_{uuid.uuid4().hex[:12]}")
    table = rate_table(objects, folder, seen).checkpoint(eager=True)
    counts = seen.get
    log.info(
        "%s: %s documents, %s adding no rows",
        folder,
        counts.get("documents"),
        counts.get("documents_without_rows"),
    )
    return table, counts


def legacy_rate_table(objects: DataFrame) -> DataFrame:
    """Rate rows of the older SGD-based documents, dated by file name."""
    return rate_table(objects, LEGACY_RATES_FOLDER)


def rate_day(
    objects: DataFrame,
    run_date: dt.date | str,
    folder: str = RATES_FOLDER,
    observation: Observation | None = None,
) -> DataFrame:
    """Rate rows of the single document of one date; empty when it is missing or bad."""
    one = objects.where(F.col("path") == F.lit(document_path(folder, run_date)))
    return rate_table(one, folder, observation)


def rate_range(
    objects: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    folder: str = RATES_FOLDER,
    observation: Observation | None = None,
) -> DataFrame:
    """Rate rows of the documents dated start..end; the path range prunes the scan."""
    lo, hi = document_path(folder, start), document_path(folder, end)
    return rate_table(objects.where(F.col("path").between(lo, hi)), folder, observation)


def rate_file_audit(objects: DataFrame, folder: str = RATES_FOLDER) -> DataFrame:
    """(path, reason, modified) for every suspect object of the rate folder.

    Reasons: 'name' (not ``<folder>/<real date>.json``; nothing else checked),
    'parse' (not a JSON object), 'no_rates' (no rates object), 'date_mismatch'
    (a 'date' text differing from the path date), 'bad_rate' (an entry that is
    null, not a number, zero or negative), 'no_base' (no entry for the base).
    """
    inside = objects.where(F.col("path").startswith(folder + "/"))
    d = path_date(F.col("path"), folder)
    doc = rate_document(F.col("body"))
    checked = inside.select("path", "modified", d.alias("date"), doc.alias("doc"))
    raw = F.col("doc.raw_rates")
    base = F.col("doc.base")
    has_rates = raw.isNotNull()
    bad_entry = F.exists(
        F.map_values(raw),
        lambda v: ~is_json_number(v) | (F.variant_get(v, "$", "double") <= 0),
    )
    reasons = F.array(
        F.when(F.col("date").isNull(), F.lit("name")),
        F.when(F.col("date").isNotNull() & ~F.coalesce(F.col("doc.is_object"), F.lit(False)), F.lit("parse")),
        F.when(F.col("date").isNotNull() & F.col("doc.is_object") & ~has_rates, F.lit("no_rates")),
        F.when(
            F.col("date").isNotNull()
            & F.col("doc.is_object")
            & F.col("doc.date_text").isNotNull()
            & (F.col("doc.date_text") != F.date_format(F.col("date"), "yyyy-MM-dd")),
            F.lit("date_mismatch"),
        ),
        F.when(F.col("date").isNotNull() & has_rates & bad_entry, F.lit("bad_rate")),
        F.when(
            F.col("date").isNotNull()
            & has_rates
            & (base.isNull() | ~F.coalesce(F.array_contains(F.map_keys(raw), base), F.lit(False))),
            F.lit("no_base"),
        ),
    )
    return checked.select(
        "path", F.explode(F.array_compact(reasons)).alias("reason"), "modified"
    )


def rewritten_documents(objects: DataFrame, min_days: int = 7, folder: str = RATES_FOLDER) -> DataFrame:
    """Documents last written ``min_days`` or more days after their date.

    A rewrite after the daily job ran leaves that date's processed rows on the
    old rates until the date is rerun.  Columns: path, date, modified, days_late.
    """
    docs = objects.where(F.col("path").startswith(folder + "/")).withColumn(
        "date", path_date(F.col("path"), folder)
    )
    late = F.date_diff(F.col("modified").cast("date"), F.col("date"))
    return docs.where(F.col("date").isNotNull() & (late >= min_days)).select(
        "path", "date", "modified", late.alias("days_late")
    )


def rate_calendar_gaps(rates: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Calendar days of start..end without any rate row, with their run of missing days.

    The work is bounded by the number of calendar days in the range, not by the
    data: the numbering window runs over at most that many rows.
    """
    days = rates.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    present = rates.select("date").distinct()
    missing = days.join(present, on="date", how="left_anti")
    # Consecutive missing days share date - position; that difference names the run.
    numbered = missing.withColumn(
        "run", F.date_sub(F.col("date"), F.row_number().over(Window.orderBy("date")))
    )
    run = Window.partitionBy("run")
    return numbered.select(
        "date",
        F.min("date").over(run).alias("gap_start"),
        F.count(F.lit(1)).over(run).cast("int").alias("gap_days"),
    )


def distinct_bases(rates: DataFrame) -> list[str]:
    """The bases used by a rate table (bounded: one per document at most)."""
    return [r[0] for r in rates.select("base").distinct().collect()]


def rebase_rates(sources: dict[str, DataFrame], target: str | None) -> DataFrame:
    """Combine rate tables of different folders, expressed per unit of ``target``.

    Without a target the job fails when the bases differ.  Each document's rates
    become rate(currency) / rate(target) from the same document; a document
    without a positive target rate contributes nothing.  When several folders
    have the same date, the document whose base is the target wins, else the
    first folder given.
    """
    tagged = None
    for priority, (name, table) in enumerate(sources.items()):
        t = table.withColumn("source", F.lit(name)).withColumn("priority", F.lit(priority))
        tagged = t if tagged is None else tagged.unionByName(t)
    if target is None:
        bases = distinct_bases(tagged)
        if len(bases) > 1:
            raise ValueError(f"rate documents have different bases {sorted(map(str, bases))}; give a target")
        return tagged.select("date", "currency", "rate", "source")
    target_rates = tagged.where(
        (F.col("currency") == F.lit(target)) & (F.col("rate") > 0)
    ).select("date", "source", "base", "priority", F.col("rate").alias("target_rate"))
    # Winner per date: base equal to the target first, then folder order.
    rank = F.struct((F.col("base") != F.lit(target)).alias("not_target"), F.col("priority"))
    winners = target_rates.groupBy("date").agg(
        F.min_by(F.struct("source", "target_rate"), rank).alias("w")
    ).select("date", F.col("w.source").alias("source"), F.col("w.target_rate").alias("target_rate"))
    return tagged.join(winners, on=["date", "source"], how="inner").select(
        "date",
        "currency",
        (F.col("rate") / F.col("target_rate")).alias("rate"),
        "source",
    )
