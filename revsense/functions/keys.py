"""Reproducible hash keys for splits and folds.

``h(s)`` is the integer value of the first 8 hex digits of the MD5 digest of
the UTF-8 text ``s``.  A row's side and fold depend only on its key and the
seed, never on partitioning, row order or the run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(text: Column) -> Column:
    """Integer value of the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_bucket(key: Column | str, prefix: str, buckets: int) -> Column:
    """h(prefix || key) mod buckets, with the key written in decimal."""
    key = F.col(key) if isinstance(key, str) else key
    return (md5_prefix_int(F.concat(F.lit(prefix), key.cast("string"))) % buckets).cast("int")


def split_side(key: Column | str, seed: int = 42, train_percent: int = 80) -> Column:
    """'train' when h('<seed>:' || key) mod 100 is below ``train_percent``, else 'heldout'."""
    return F.when(keyed_bucket(key, f"{seed}:", 100) < train_percent, F.lit("train")).otherwise(
        F.lit("heldout")
    )


def fold_of(key: Column | str, seed: int = 42, num_folds: int = 3) -> Column:
    """Cross-validation fold h('fold:<seed>:' || key) mod num_folds."""
    return keyed_bucket(key, f"fold:{seed}:", num_folds)
