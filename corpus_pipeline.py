"""Prepare a document table for training: five stages, each on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.benchmark_leaks import benchmark_leaks, without_leaks
from revsense.llm.exact_copies import exact_copies
from revsense.llm.language_spans import UNKNOWN, fit_language_labels, label_languages
from revsense.llm.near_copies import near_copies
from revsense.llm.source_mix import mix_sources
from revsense.session import fresh_path


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter."""
    model = fit_language_labels(docs)
    labelled = label_languages(docs.select(F.struct("*").alias("document"), "text"), model)
    return labelled.where(F.col("lang_pred") != UNKNOWN).select("document.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those with equal text, and one row of those that also share its ``doc_id``."""
    same = ["doc_id", "text_sha256"]
    kept = exact_copies(docs).where("kept").select(same)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.withColumn("text_sha256", digest).join(kept, same, "left_semi").dropDuplicates(same).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(near_copies(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without_leaks(docs, benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights.

    ``copy`` numbers the repeats and replaces a column of that name.  Rows that
    share a ``doc_id`` are repeated equally often.
    """
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    repeats = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return docs.drop("copy").join(repeats, "doc_id")


STAGES = [
    ("language", with_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark_leaks", without_benchmark_leaks),
    ("source_mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
