"""Labelled reviews: one row per review id, with acceptance status.

Copies of a review id are identical, so de-duplication keeps any one of
them.  The de-duplicated frame is hash-partitioned on ``review_id``; every
later per-review aggregation that keys on ``review_id`` reuses that
partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TRAIN_FILE
from revsense.functions.text import is_blank
from revsense.sources.tables import read_table

# Upper bound on small lookup lists pulled to the driver (label names, stop
# words).  They are fixed configuration tables; a larger one is an error.
MAX_LOOKUP_ROWS = 100_000


def bounded_collect(df: DataFrame, what: str, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a lookup table only after proving it holds at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; refusing to collect it")
    return rows


def label_names_map(label_names: DataFrame) -> dict[str, str]:
    """label -> display name (the fixed, small label_names table)."""
    return {r["label"]: r["display_name"] for r in bounded_collect(label_names, "label_names")}


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """All stop words, lower-cased and sorted (the fixed, small stop_words table)."""
    rows = bounded_collect(stop_words.select("word").where(F.col("word").isNotNull()), "stop_words")
    return sorted({r["word"].lower() for r in rows})


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (copies are identical, so any one is kept)."""
    return reviews.dropDuplicates(["review_id"])


def load_reviews(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """The labelled_reviews table read with its declared schema, one row per review_id.

    ``where`` selects reviews before de-duplication, which is the same because
    copies are identical, and lets the condition reach the scan.
    """
    rows = read_table(spark, tables_dir, "labelled_reviews")
    return distinct_reviews(rows if where is None else rows.where(where))


def with_status(reviews: DataFrame, valid_labels: list[str]) -> DataFrame:
    """Add status ('accepted' or 'quarantined') and reason.

    A row is accepted when its label exactly equals a listed label and its
    title or review has a character left after trimming white space.
    Otherwise the reason is 'null_label', else 'unknown_label', else 'no_text'.
    """
    label = F.col("label")
    known = label.isin(valid_labels) if valid_labels else F.lit(False)
    reason = (
        F.when(label.isNull(), F.lit("null_label"))
        .when(~known, F.lit("unknown_label"))
        .when(is_blank("title") & is_blank("review"), F.lit("no_text"))
    )
    return reviews.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )


def has_valid_label(valid_labels: list[str]):
    return F.col("label").isin(valid_labels) if valid_labels else F.lit(False)


def is_accepted_train_row(valid_labels: list[str]) -> Column:
    """True for train-file rows whose label exactly equals a listed label (what training fits on)."""
    return (F.col("file_name") == TRAIN_FILE) & has_valid_label(valid_labels)


def label_quarantine(valid_labels: list[str]) -> Column:
    """Why a label keeps a row out of training: 'null_label', 'unknown_label', or null when it is valid."""
    return F.when(F.col("label").isNull(), "null_label").when(~has_valid_label(valid_labels), "unknown_label")
