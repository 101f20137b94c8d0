"""Mine hard negatives: for each anchor, rows of other labels that are almost as similar as its positives.

Scores are inner products of whole numbers.  All anchors meet all rows, in
blocks: rows are dealt into chunks and anchors into blocks by a hash of their
ids, and each pair of a block and a chunk is one task's work.  A task sums up its
vectors by segments, each with its mean and its deviation.  For two vectors, the
products of the means, plus or minus the products of the deviations, bound the
score; rows whose bounds rule them out are left behind, the segments of the rest
are halved, and only those that outlast the finest segments are scored exactly.
The best of all tasks are merged, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Components of the vectors in one chunk of rows, and in one block of anchors.
CHUNK = 1 << 19
BLOCK = 1 << 18
#: Shortest segment that is summed up.
LEAST_SEGMENT = 4
#: Components become whole numbers: floor(SCALE * x).
SCALE = 256

_ALL = (-(1 << 62), 1 << 62)


class Level(NamedTuple):
    """Segments of equal rank: their lengths, and each vector's means and root sums of squared deviations."""

    length: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray


def levels(vectors: np.ndarray) -> list[Level]:
    """Sum vectors up by one segment, then by its halves, and so on."""
    n = vectors.shape[1]
    values, out, parts = vectors.astype(np.float64), [], 1
    while n and (parts == 1 or n // parts >= LEAST_SEGMENT):
        edges = np.arange(parts + 1) * n // parts
        length = np.diff(edges)
        mean = np.add.reduceat(values, edges[:-1], axis=1) / length
        deviation = np.add.reduceat((values - np.repeat(mean, length, axis=1)) ** 2, edges[:-1], axis=1)
        out.append(Level(length, mean, np.sqrt(deviation)))
        parts *= 2
    return out


def best_in_ranges(
    vectors: np.ndarray, ids: np.ndarray, summed: list[Level], rows: np.ndarray, anchor: int, anchors: tuple, ranges: list, k: int
) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores, the k best of ``rows`` for one anchor: (rows, scores), best first, ties by id.

    ``anchors`` holds the anchors' vectors and their levels.
    """
    of_anchor, anchor_levels = anchors
    for level, own in zip(summed, anchor_levels):
        if len(rows) <= k:
            break
        mean, deviation = level.mean[rows], level.deviation[rows]
        centre = mean @ (own.mean[anchor] * own.length)
        spread = deviation @ own.deviation[anchor]
        # Rounding must not rule out a row.
        spread += 1e-6 + 1e-9 * (np.abs(mean) @ np.abs(own.mean[anchor] * own.length) + spread)
        lower, upper = centre - spread, centre + spread
        open_ = np.zeros(len(rows), bool)
        for low, high in ranges:
            sure = lower[(lower >= low) & (upper <= high)]
            least = np.partition(sure, -k)[-k] if len(sure) >= k else low
            open_ |= (upper >= least) & (lower <= high)
        rows = rows[open_]
    scores = vectors[rows] @ of_anchor[anchor]
    for low, high in ranges:
        own = np.flatnonzero((scores >= low) & (scores <= high))
        own = own[np.lexsort((ids[rows[own]], -scores[own]))[:k]]
        yield rows[own], scores[own]


def whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """A matrix with floor(SCALE * x) of each component; shorter vectors end in zeros."""
    column = vectors.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((len(sizes), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _one_row_each(rows: pa.Table) -> pa.Table:
    """Of the rows with one id, which are always in one chunk, the least."""
    ids = rows["id"].to_numpy()
    _, first, times = np.unique(ids, return_index=True, return_counts=True)
    if len(first) == len(ids):
        return rows
    for i in np.flatnonzero(times > 1):
        same = np.flatnonzero(ids == ids[first[i]]).tolist()
        first[i] = min(same, key=lambda r: (rows["label"][r].as_py(), rows["vector"][r].as_py()))
    return rows.take(pa.array(first))


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, chunks: int, blocks: int) -> DataFrame:
    """The k best rows in each anchor's ranges of scores: (anchor_id, range, id, score).

    ``anchors`` has (id, label, vector, low, high), the last two being arrays.
    """

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = _one_row_each(rows)
        vectors, of_anchors = whole_numbers(rows["vector"]), whole_numbers(anchors["vector"])
        width = max(vectors.shape[1], of_anchors.shape[1])
        vectors, of_anchors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, of_anchors))
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        summed, both = levels(vectors), (of_anchors, levels(of_anchors))
        of_label = {label: np.flatnonzero((labels == label) == same_label) for label in set(anchors["label"].to_pylist())}
        found = []
        for i, anchor in enumerate(anchors.select(["id", "label", "low", "high"]).to_pylist()):
            own = of_label[anchor["label"]]
            own = own[ids[own] != anchor["id"]]
            ranges = list(zip(anchor["low"], anchor["high"]))
            for n, (best, scores) in enumerate(best_in_ranges(vectors, ids, summed, own, i, both, ranges, k)):
                found.append((np.full(len(best), anchor["id"]), np.full(len(best), n), ids[best], scores))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "range", "id", "score"), columns)))

    chunk, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (chunks, blocks))
    dealt = rows.select("*", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # New names keep the two sides apart where one was made from the other.
    asked = anchors.select(
        *(F.col(c).alias(c) for c in ("id", "label", "vector", "low", "high")),
        block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )
    found = (
        dealt.groupBy("block", "chunk")
        .cogroup(asked.groupBy("block", "chunk"))
        .applyInArrow(search, "anchor_id long, range long, id long, score long")
    )
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows that meet ``is_anchor``.

    An anchor's positives are its ``positives`` best other rows of its label.
    For each of them come the ``negatives`` best rows of other labels whose score
    is within ``percent`` of the positive's, ends included.  Ties go to the
    smaller id.  A positive without such rows has none in the result.

    Rows take no part if the id, label or vector is null or a component is null
    or not finite.  Of repeated rows with one id, the least by label and vector
    counts.  Components that a shorter vector lacks count as 0.  Scores must fit
    64 bits.  Other columns are ignored, whatever their names.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (
        rows.select(
            F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .where(~bad)
    )
    size = F.size("vector")
    components, of_anchors = rows.agg(F.sum(size), F.sum(F.when(F.col("is_anchor"), size))).first()
    chunks, blocks = ((n or 0) // most + 1 for n, most in ((components, CHUNK), (of_anchors, BLOCK)))
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    rows = rows.drop("is_anchor")

    every = anchors.select("*", *(F.array(F.lit(end)).alias(name) for name, end in zip(("low", "high"), _ALL)))
    nearest = _search(rows, every, True, positives, chunks, blocks)
    nearest = nearest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    # The ranges of whole scores that lie within both percentages of each positive's.
    low, high = percent
    asked = anchors.join(nearest.withColumnRenamed("anchor_id", "id"), "id").select(
        "id", "label", "vector",
        F.transform("positives", lambda p: -F.floor(-p["score"] * low / F.lit(100))).alias("low"),
        F.transform("positives", lambda p: F.floor(p["score"] * high / F.lit(100))).alias("high"),
    )
    found = _search(rows, asked, False, negatives, chunks, blocks)
    positive = F.get("positives", F.col("range").cast("int"))
    return found.join(nearest, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with the label of every seventh one moved on by one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
