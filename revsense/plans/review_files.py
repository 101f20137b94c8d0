"""Training from a folder of review files, given only its path.

The files have no row keys, so each row gets one from its content and, where
rows are equal, a number.  Splits and folds then do not depend on how the rows
are spread over files or tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TRAIN_FILE, TrainConfig
from revsense.plans.corpus import ReviewCorpus
from revsense.plans.training import report_frame, train
from revsense.session import written
from revsense.sources.bundle import save_bundle
from revsense.sources.tables import name_columns, read_csv, read_json

COLUMNS = ("label", "title", "review")


def with_content_keys(rows: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, label, title, review): the MD5 of a row's content, "-", and a number from 0 for equal rows.

    Null texts become empty.  Equal rows are counted before they are numbered, so
    a row that fills half of the files is no heavier than any other.
    """
    rows = rows.select("label", *[F.coalesce(c, F.lit("")).alias(c) for c in COLUMNS[1:]])
    content = F.concat_ws("\x1f", F.coalesce("label", F.lit("")), "title", "review")
    counted = rows.groupBy(*COLUMNS).agg(F.count("*").alias("n"))
    numbered = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("number"))
    return numbered.select(F.concat_ws("-", F.md5(content.cast("binary")), F.col("number").cast("string")).alias(key), *COLUMNS)


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """(label, title, review) of all CSV files without header and JSON Lines files under ``path``."""
    csv = name_columns(read_csv(spark, path, "_c0 string, _c1 string, _c2 string", glob="*.csv"), COLUMNS)
    json = read_json(spark, path, ", ".join(f"{c} string" for c in COLUMNS), glob="*.json*")
    return csv.unionByName(json)


def train_from_files(
    spark: SparkSession, path: str, tables_dir: str, bundle_path: str, config: TrainConfig | None = None
) -> DataFrame:
    """Train on the review files under ``path``, save the bundle at ``bundle_path`` and report as training does.

    Stop words and label names come from ``tables_dir``.
    """
    rows = written(with_content_keys(read_review_files(spark, path)), "review_files")
    bundle = train(ReviewCorpus(spark, tables_dir, config, rows.withColumn("file_name", F.lit(TRAIN_FILE))))
    save_bundle(spark, bundle, bundle_path)
    return report_frame(spark, bundle)
