"""Train/held-out splits, folds and side counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.functions.keys import fold_of, split_side


def keyed_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 80) -> DataFrame:
    """Add ``side`` ('train' or 'heldout') from a hash of the key and seed.

    Independent of partitioning, row order and run; unstratified.
    """
    return df.withColumn("side", split_side(key, seed, train_percent))


def random_split(df: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``side`` by a seeded uniform draw per row (for input without a usable key).

    Like ``randomSplit``, the assignment is fixed for the same seed, input and
    partitioning.
    """
    return df.withColumn(
        "side", F.when(F.rand(seed) < fraction, F.lit("train")).otherwise(F.lit("heldout"))
    )


def with_folds(df: DataFrame, key: str, seed: int = 42, num_folds: int = 3) -> DataFrame:
    """Add ``fold`` in 0..num_folds-1 from a hash of the key and seed."""
    return df.withColumn("fold", fold_of(key, seed, num_folds))


def split_sizes(sides: DataFrame, side_col: str = "side") -> DataFrame:
    """(side, rows) for 'train' and 'heldout', zero when a side is empty."""
    counts = sides.groupBy(side_col).agg(F.count(F.lit(1)).alias("n"))
    both = sides.sparkSession.createDataFrame([("train",), ("heldout",)], "side string")
    return both.join(F.broadcast(counts).withColumnRenamed(side_col, "side"), "side", "left").select(
        "side", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows")
    )
