"""From raw documents to a training mix, stage by stage.

Each stage takes a session, the documents its predecessor kept, and the folder with
the other tables (``labels``, ``benchmark``), and returns a DataFrame.  ``run``
applies all stages and writes each one's result before the next reads it.

Documents have ``doc_id``, ``text`` and ``source``; other columns stay as they are, but for
``n_chars``, which follows the text if there is one.  A null text has no words.  Rows that
repeat a doc_id are one document from the near-copy stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import quality_rules
from fxledger.llm.decontamination import find_passages
from fxledger.llm.labelled import bounded_sample, fold
from fxledger.llm.line_dedup import REMOVED, remove_repeated_lines
from fxledger.llm.mixing import mix
from fxledger.llm.near_dedup import near_copies
from fxledger.llm.queries import LABEL_FOLDS, MAX_TRAINING_ROWS
from fxledger.llm.words import WORD_PATTERN
from fxledger.operators.joins import SizedSide
from fxledger.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the basic and the learned quality rules keep."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = bounded_sample(labels.where(fold("doc_id", LABEL_FOLDS) != 0), MAX_TRAINING_ROWS)
    rules = quality_rules.learn_from(docs, known)
    statistics = quality_rules.text_statistics(docs)
    return _only(docs, quality_rules.judged(statistics, rules).where("kept"))


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; those that lose all their words go."""
    left = remove_repeated_lines(docs)
    emptied = (F.col(REMOVED) > 0) & ~F.col("text").rlike(WORD_PATTERN)
    left = left.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        changed = F.when(F.col(REMOVED) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", changed)
    return left.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return _one_row_each(_only(docs, near_copies(docs, percent=80).where("kept")))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with ``copies``, the number of times that each is in it.

    Documents without a doc_id are not taken.  ``copies`` replaces a column of that name.
    """
    docs = _one_row_each(docs.where("doc_id is not null"))
    others = [c for c in docs.columns if c.lower() != "copies"]
    taken = mix(docs.select("doc_id", "source", "text")).where("copies > 0").select("doc_id", "copies")
    return docs.select(*others).join(taken, "doc_id").select(*others, "copies")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-copy dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix made from the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``kept``; null ids are equal."""
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id"))
    return docs.alias("docs").join(kept.select("doc_id").alias("kept"), same, "left_semi")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id that isn't null.  Only rows that repeat one are moved."""
    counts = docs.where("doc_id is not null").groupBy("doc_id").count()
    repeated = SizedSide.of(counts.where("count > 1").select("doc_id"))
    if repeated.df.isEmpty():
        return docs
    again = docs.join(repeated.side(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(repeated.side(), "doc_id", "left_anti").union(again)
