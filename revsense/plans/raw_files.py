"""Training and evaluation straight from raw CSV and JSON Lines review files.

Records are parsed as in ingestion.  The parsed table is written once, so the
later steps do not parse again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TRAIN_FILE, TrainConfig
from revsense.plans.corpus import ReviewCorpus
from revsense.plans.evaluation import report, score_labelled
from revsense.plans.training import bundle_path, registered_bundle, report_frame, train
from revsense.session import durable_path, fresh_path
from revsense.sources.bundle import Bundle, load_bundle
from revsense.sources.landing import parse_landing, write_parsed
from revsense.sources.tables import read_table


def labelled_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the raw files as a train-file review; malformed ones have a ``reason`` and no label."""
    path = fresh_path(spark, "parsed_records")
    parse_landing(read_table(spark, tables_dir, "landing_records")).write.parquet(path)
    return (
        spark.read.parquet(path)
        .withColumnsRenamed({"record_id": "review_id", "file_name": "landing_file"})
        .withColumn("file_name", F.lit(TRAIN_FILE))
    )


def train_from_raw_files(spark: SparkSession, tables_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Train and save a bundle from the raw files; one row per model with its chosen point and the record counts."""

    def fit() -> Bundle:
        return train(ReviewCorpus(spark, tables_dir, config, labelled_records(spark, tables_dir)))

    path = bundle_path(spark, tables_dir, config, reviews="landing_records")
    return report_frame(spark, registered_bundle(spark, path, fit))


def evaluate_raw_files(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Measure the bundle saved at ``path`` on the well-formed records of the raw files.

    Nothing is fitted, and a missing bundle or part of one is an error before any
    record is read.  Malformed records go to a quarantine table with their reason.
    """
    bundle = load_bundle(spark, path)
    reviews = fresh_path(spark, "raw_test_records")
    quarantine = durable_path(spark, "quarantine", uuid.uuid4().hex)
    write_parsed(parse_landing(read_table(spark, tables_dir, "landing_records")), reviews, quarantine)
    return report(score_labelled(spark.read.parquet(reviews).withColumnRenamed("record_id", "review_id"), bundle))
