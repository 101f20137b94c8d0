"""Delete runs of lines that an earlier document, or an earlier place, already has.

Winnowing picks the line with the smallest hash in every window of a few lines,
so two texts that share a run of that length share a picked line.  Only around
lines picked at two places or more are windows compared; equal windows that
overlap make up the repeated run, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import checkpoint_root


def _windows(run: int) -> Column:
    """Each window of ``run`` lines: its place, its own hash, and the smallest line hash with its place."""

    def window(i: Column) -> Column:
        own = F.slice("hashes", i + 1, F.lit(run))
        return F.struct(
            i.alias("line"),
            F.xxhash64(own).alias("window"),
            F.array_min(own).alias("picked"),
            (i + F.array_position(own, F.array_min(own)).cast("int") - 1).alias("at"),
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - run, F.lit(0)))
    return F.transform(starts, window)


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", run: int = 3) -> DataFrame:
    """Remove every line that lies in a run of ``run`` lines which also starts earlier.

    Earlier means in a document with a smaller key, or further up in the same
    one.  Lines are compared without white space at their ends, and blank lines
    are lines like others.  A text of fewer
    lines is one run.  What repeats is judged on the input, not on what is left.
    Returns one row per input row: key, text (null stays null), n_lines,
    n_removed and removed (numbers of the removed lines, from 0).  Rows that
    repeat a key are no repeats of each other.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    lines = F.split("text", "\n", -1)
    hashes = F.transform(lines, lambda line: F.xxhash64(F.btrim(line, F.lit(" \t\r"))))
    windows = docs.where("text is not null").select("id", hashes.alias("hashes")).select("id", F.explode(_windows(run)).alias("w")).select("id", "w.*").checkpoint()

    place = F.struct("id", "at")
    met = windows.groupBy("picked").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b").select("picked")
    around = windows.join(met, "picked", "left_semi")
    earliest = around.groupBy("window").agg(F.min(F.struct("id", "line")).alias("first"), F.max(F.struct("id", "line")).alias("last")).where("first < last")
    later = around.join(earliest.select("window", "first"), "window").where(F.struct("id", "line") > F.col("first"))
    covered = later.groupBy("id").agg(F.collect_set("line").alias("starts"))
    removed = F.array_sort(F.array_distinct(F.flatten(F.transform("starts", lambda i: F.sequence(i, i + run - 1)))))

    joined = docs.join(covered.select("id", removed.alias("removed")), "id", "left")
    removed = F.filter(F.coalesce("removed", F.array().cast("array<int>")), lambda i: i < F.size(lines))
    # Lines and their numbers go side by side, so that each is looked up in a map, not in a list.
    gone = F.map_from_arrays("removed", "removed")
    kept = F.filter(lines, lambda line, i: F.element_at(F.col("gone"), i).isNull())
    return joined.withColumn("removed", removed).withColumn("gone", gone).select(
        F.col("id").alias(key),
        F.when(F.size("removed") == 0, F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.size("removed").alias("n_removed"),
        "removed",
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove later copies of line runs from all documents."""
    return without_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
