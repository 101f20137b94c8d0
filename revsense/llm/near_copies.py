"""Find near copies by min-max hashing of word shingles.

Each permutation of the shingles gives a document two values, its smallest and
its largest, so half as many hashes are evaluated as with minima alone.  Bands
of these values bring likely pairs together.  Documents that bands connect form
a family; within a family, similarities are computed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.components import components
from revsense.llm.words import mix, shingles_of, slices, stream, texts_of, words_of
from revsense.session import fresh_path

#: A pair with similarity 0.85 misses all bands once in four million times; one with 0.4 meets in 6 of 100 cases.
PERMUTATIONS, BAND = 140, 7
#: Text and documents that a block of a family holds at most, about; blocks are compared two at a time.
_BLOCK_BYTES, _BLOCK_DOCS = 4 << 20, 1500
_SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
_U = np.uint64


def _distinct(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, and where they begin."""
    shingles = shingles.copy()
    for a, b in zip(first[:-1], first[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][first[:-1] < first[1:]]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def min_max_bands(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Band values of non-empty sets, one row each; minima and maxima fill bands of their own."""
    low = np.empty((PERMUTATIONS, len(first) - 1), _U)
    high = np.empty_like(low)
    for k, factor in enumerate(stream(10, PERMUTATIONS) | _U(1)):
        value = shingles * factor
        np.minimum.reduceat(value, first[:-1], out=low[k])
        np.maximum.reduceat(value, first[:-1], out=high[k])
    values = mix(np.concatenate([low, high])).reshape(-1, BAND, len(first) - 1)
    bands = (values * stream(11, BAND)[None, :, None]).sum(axis=1, dtype=_U)
    return mix(bands + stream(12, len(bands))[:, None]).T


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            shingles, first = _distinct(*shingles_of(words_of(texts), size))
            n = np.diff(first)
            some = np.flatnonzero(n)
            at = np.append(first[some], len(shingles))
            sums = np.zeros((2, len(n)), _U)
            bands = np.zeros((0, 2 * PERMUTATIONS // BAND), _U)
            if len(some):
                for k in (0, 1):
                    sums[k, some] = np.add.reduceat(mix(shingles + _U(k + 1)), at[:-1])
                bands = min_max_bands(shingles, at)
            bounds = np.concatenate([[0], np.cumsum((n > 0) * (2 * PERMUTATIONS // BAND))]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(n),
                    *(pa.array(x.view(np.int64)) for x in sums),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.ascontiguousarray(bands).reshape(-1).view(np.int64))),
                ],
                ["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def _linked(ids: np.ndarray, texts: list[str], size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same documents as all links among these do."""
    shingles, first = _distinct(*shingles_of(words_of(texts_of(pa.array(texts, pa.string()))), size))
    n, count = np.diff(first), len(ids)
    _, column, often = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), n)
    shared = often[column] > 1
    place = np.cumsum(often > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((count, count), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((count, width), np.float32)
        part[row[a:b], column[a:b] - begin] = 1
        both += part @ part.T
    either = n[:, None] + n[None, :] - both
    close = (100 * both >= percent * either) & (n > 0)[:, None]
    label = np.arange(count)
    while True:
        new = np.where(close, label[None, :], count).min(axis=1)
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush():
            ids = np.array([h[3] for h in held], np.int64)
            order = np.argsort(ids)
            a, b = _linked(ids[order], [held[i][4] for i in order], size, percent)
            return pa.record_batch([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and held[0][:3] != row[:3]:
                    yield flush()
                    held = []
                held.append(row)
        if held:
            yield flush()

    return run


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` similar (Jaccard), directly or by others.

    A set holds the distinct runs of ``size`` words, A-Z lower-cased; a text
    with fewer words is one run, and a text without words (or null) is linked
    with nothing.  Returns one row per input row: key, n_shingles, component_id
    (the smallest key of the group) and kept (key = component_id).
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    path = fresh_path(spark, "near-copies")
    docs.mapInArrow(_sketched(size), _SKETCH).write.parquet(path)
    sketches = spark.read.schema(_SKETCH).parquet(path)

    # Equal sets are linked; the smallest key stands for them from here on.
    same = ["n_shingles", "set_a", "set_b"]
    first = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("rep"))
    members = sketches.select("id", *same).join(first, same, "left").select("id", "n_shingles", F.coalesce("rep", "id").alias("rep"))
    reps = first.select(F.col("rep").alias("id"), *same)
    banded = sketches.join(reps, ["id", *same], "left_semi").select("id", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("most")).where("b < most").select("band", "b")
    families = components(banded.join(meeting, "band").select(F.col("id").alias("a"), "b")).withColumnsRenamed({"node": "id", "component": "family"})

    texts = docs.join(families, "id").dropDuplicates(["id"])
    weights = families.join(docs.select("id", F.octet_length("text").alias("bytes")), "id").groupBy("family")
    blocks = weights.agg(F.ceil(F.greatest(F.sum("bytes") / _BLOCK_BYTES, F.count("*") / _BLOCK_DOCS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        texts.join(blocks, "family")
        .select("family", own.alias("own"), other.alias("other"), "id", "text")
        .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text")
        .repartition("family", "i", "j")
        .sortWithinPartitions("family", "i", "j")
    )
    linked = components(dealt.mapInArrow(_confirmed(size, percent), "a bigint, b bigint"))
    return (
        members.join(linked.withColumnRenamed("node", "rep"), "rep", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "rep").alias("component_id"))
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
