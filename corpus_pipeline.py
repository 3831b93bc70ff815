"""Turns a table of documents into tokens for training a language model.

Each stage takes the documents that the one before kept and returns those that
it keeps, with the same columns; the last returns tokens. Columns beyond
``doc_id text lang source n_chars`` are carried along, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltarc.llm import bpe, language, leaks, near, secrets
from voltarc.session import new_run_folder
from voltarc.tables import table_path

_KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def _with_plain_names(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a step while other columns have names that cannot clash with those it adds."""
    names = [c if c in _KNOWN else f"carried_{k}" for k, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str, least_score: float = 0.3) -> DataFrame:
    """Drops texts that are null, have no letter or fit no language; fills in missing languages."""

    def step(docs: DataFrame) -> DataFrame:
        found = language.identify(docs, language.train(docs)).where((F.col("lang_pred") != "und") & (F.col("score") >= least_score))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _with_plain_names(docs, step)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies. Rows without ``doc_id`` stay."""
    copies = f"{new_run_folder(spark, 'copies')}/doc_id"
    near.near_duplicates(docs).where("not kept").select("doc_id").distinct().write.parquet(copies)
    # Read back, the list has a known size: Spark broadcasts it if it is small, and then no text moves.
    return docs.join(spark.read.parquet(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _with_plain_names(docs, lambda docs: leaks.find_leaks(docs, benchmark).where("n_hit = 0"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secret values in the texts and brings ``n_chars`` up to date."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tokens``, and whether decoding them gives the text back."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = bpe.encode(texts, bpe.default_vocabulary(), ["doc_id", "text"], restore=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.col("ids").alias("tokens"), (F.col("restored") == F.col("text")).alias("restorable"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret removal", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written to the shared folder and read again."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
