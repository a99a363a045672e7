"""The corpus jobs over the tables of a data folder, with production settings.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import quality_rules
from fxledger.llm.context_tree import score_held_out
from fxledger.llm.decontamination import find_passages
from fxledger.llm.labelled import bounded_sample, fold
from fxledger.llm.language_id import identify, learn_languages
from fxledger.llm.line_dedup import remove_repeated_lines
from fxledger.llm.mixing import mix
from fxledger.llm.near_dedup import near_copies
from fxledger.llm.quality_classifier import learn_quality, score_quality
from fxledger.llm.substring_dedup import remove_repeated_runs
from fxledger.llm.url_filter import HostRule, judge_urls
from fxledger.llm.vector_dedup import near_vectors

# Labelled rows that a classifier or a rule list learns from, at most.
MAX_TRAINING_ROWS = 20_000
# Labelled rows whose character counts the language model of language_of_text has, at most.
MAX_LANGUAGE_ROWS = 100_000
# Share of documents whose labels are never learned from: one in so many.
LABEL_FOLDS = 5
# The same for texts that the language model is measured on.
TEXT_FOLDS = 10

HOST_RULES = (
    HostRule("com", "/", allow=True),
    HostRule("example.com", "/en/", allow=False),
    HostRule("www.example.com", "/en/", allow=True),
    HostRule("net", "/es/", allow=False),
    HostRule("net", "/fr/", allow=False),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = bounded_sample(
        labels.where((fold("doc_id", LABEL_FOLDS) != 0) & F.col("quality").isNotNull()), MAX_TRAINING_ROWS
    )
    known = known.select("doc_id", F.col("quality").alias("label"))
    weights = learn_quality(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    return score_quality(docs, weights).select(
        "doc_id",
        (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without runs of 20 words that occurred earlier."""
    return remove_repeated_runs(_table(spark, data_dir, "documents"), window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its host and path."""
    return judge_urls(_table(spark, data_dir, "pages"), HOST_RULES)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of lines that occurred earlier."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mix(_table(spark, data_dir, "documents"), weights=(5, 2, 1), percent=150, most_copies=2)


def language_of_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from labelled ones."""
    docs = _table(spark, data_dir, "documents")
    known = docs.where((fold("doc_id", LABEL_FOLDS) != 0) & F.col("lang").isNotNull())
    model = learn_languages(bounded_sample(known, MAX_LANGUAGE_ROWS))
    return identify(docs, model).select(
        "doc_id", (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, copied or slightly edited."""
    return find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text, and whether basic and learned rules keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = bounded_sample(labels.where(fold("doc_id", LABEL_FOLDS) != 0), MAX_TRAINING_ROWS)
    rules = quality_rules.learn_from(docs, known)
    return quality_rules.judged(quality_rules.text_statistics(docs), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 5-word sequences."""
    return near_copies(_table(spark, data_dir, "documents"), percent=85)


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable a byte-level language model finds each text, against a word model."""
    held_out = fold("doc_id", TEXT_FOLDS) == 0
    return score_held_out(_table(spark, data_dir, "documents"), held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return near_vectors(_table(spark, data_dir, "embeddings"), min_cosine=0.98)
