"""Majority vote over prediction columns, as one JVM expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def majority_vote(*cols: Column | str) -> Column:
    """Most frequent non-null value among the voters.

    A tie goes to the tied value that appears first in voter order (the
    first position whose count is the maximum holds exactly that value).
    Nulls are ignored, and a row with no non-null vote gets -1.
    """
    votes = F.array(*[(F.col(c) if isinstance(c, str) else c).cast("int") for c in cols])
    valid = F.filter(votes, lambda v: v.isNotNull())
    counts = F.transform(valid, lambda v: F.size(F.filter(valid, lambda u: u == v)))
    first_best = F.array_position(counts, F.array_max(counts))
    return F.when(F.size(valid) == 0, F.lit(-1)).otherwise(
        F.element_at(valid, first_best.cast("int"))
    ).cast("int")
