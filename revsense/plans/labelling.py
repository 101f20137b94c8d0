"""Label dictionary, label encoding and decoding, splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import decode_label, display_name, encode_label
from revsense.operators.sampling import random_split, split_sizes
from revsense.plans.corpus import ReviewCorpus
from revsense.sources.reviews import is_accepted_train_row


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, label_index, rows) over accepted train rows, by rows descending then label."""
    return ReviewCorpus(spark, tables_dir).dictionary()


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, label, label_index) for every review; null or unseen labels get -1."""
    corpus = ReviewCorpus(spark, tables_dir)
    labels = corpus.labels()
    return corpus.reviews.select("review_id", "label", encode_label("label", labels).alias("label_index"))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label_index, label, display_name) for -1 and every dictionary index."""
    corpus = ReviewCorpus(spark, tables_dir)
    labels = corpus.labels()
    idx = spark.range(-1, len(labels)).select(F.col("id").cast("int").alias("label_index"))
    return idx.select(
        "label_index",
        decode_label("label_index", labels).alias("label"),
    ).select("label_index", "label", display_name("label", corpus.label_names).alias("display_name"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, side): keyed 80/20 split of the accepted train rows."""
    return ReviewCorpus(spark, tables_dir).sides.select("review_id", "side")


def split_sizes_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(side, rows) for the keyed split."""
    return split_sizes(ReviewCorpus(spark, tables_dir).sides)


def random_split_80_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, side): seeded per-row draw, as an unkeyed random split does."""
    corpus = ReviewCorpus(spark, tables_dir)
    rows = corpus.select_reviews(is_accepted_train_row(corpus.valid_labels))
    return random_split(rows, 0.8, corpus.config.seed).select("review_id", "side")


def cross_validation_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, fold) for the training side."""
    return ReviewCorpus(spark, tables_dir).sides.where(F.col("side") == "train").select("review_id", "fold")


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
_ACCEPTED = """
SELECT DISTINCT review_id, label FROM labelled_reviews
WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names)
"""
_DICTIONARY = f"""
SELECT label, (row_number() OVER (ORDER BY "rows" DESC, label) - 1)::INTEGER AS label_index, "rows"
FROM (SELECT label, count(*) AS "rows" FROM ({_ACCEPTED}) GROUP BY label)
"""
_SIDES = f"""
SELECT review_id,
  CASE WHEN ('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
       THEN 'train' ELSE 'heldout' END AS side,
  (('0x' || substr(md5('fold:42:' || review_id::VARCHAR), 1, 8))::BIGINT % 3)::INTEGER AS fold
FROM ({_ACCEPTED})
"""

LABEL_DICTIONARY_SQL = _DICTIONARY

ENCODE_LABELS_SQL = f"""
WITH d AS ({_DICTIONARY})
SELECT DISTINCT r.review_id, r.label, coalesce(d.label_index, -1)::INTEGER AS label_index
FROM labelled_reviews r LEFT JOIN d ON r.label = d.label
"""

DECODE_LABELS_SQL = f"""
WITH d AS ({_DICTIONARY}),
i AS (SELECT label_index FROM d UNION ALL SELECT -1)
SELECT i.label_index::INTEGER AS label_index, d.label, n.display_name
FROM i LEFT JOIN d USING (label_index) LEFT JOIN label_names n ON n.label = d.label
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT review_id, side FROM ({_SIDES})"

SPLIT_SIZES_SQL = f"""
SELECT s.side, count(x.review_id) AS "rows"
FROM (VALUES ('train'), ('heldout')) s(side) LEFT JOIN ({_SIDES}) x USING (side)
GROUP BY s.side
"""

CROSS_VALIDATION_FOLDS_SQL = f"SELECT review_id, fold FROM ({_SIDES}) WHERE side = 'train'"
