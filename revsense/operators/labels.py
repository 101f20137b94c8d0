"""Label dictionary: class indices by falling frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.sources.reviews import MAX_LOOKUP_ROWS, bounded_collect


def label_dictionary(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """(label, label_index, rows): labels numbered from 0 by rows descending.

    Ties are broken by the label string in code-point order, so '10' comes
    before '2'.  Null labels are never numbered.  The result has one row per
    distinct label and does not depend on partitioning.
    """
    counts = (
        rows.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).cast("string").alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.orderBy(F.desc("rows"), F.asc("label"))
    # The window has no partition key: it sees one row per distinct label,
    # which is bounded by the label list, not by the data.
    return counts.select(
        "label", (F.row_number().over(order) - 1).cast("int").alias("label_index"), "rows"
    )


def dictionary_labels(dictionary: DataFrame) -> list[str]:
    """The ordered label list (position = class index), collected with a size check."""
    rows = bounded_collect(dictionary.select("label", "label_index"), "label dictionary", MAX_LOOKUP_ROWS)
    return [r["label"] for r in sorted(rows, key=lambda r: r["label_index"])]


def dictionary_frame(spark: SparkSession, labels: list[str]) -> DataFrame:
    """(label_index, label) for a stored dictionary."""
    return spark.createDataFrame(
        [(i, lab) for i, lab in enumerate(labels)], "label_index int, label string"
    )
