"""Find exact copies with an extendible-hash index on shared files.

A directory maps the leading bits of each text's hash to a bucket.  It doubles,
and buckets that hold too many bytes split, until every bucket fits a task.  A
bucket that cannot split, because one text fills it, gets several pages.  Each
page's owner chains texts by hash, compares their bytes and writes one index
entry per distinct text; entries of different pages are then matched by text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import fresh_path

#: Most leading bits that the directory tells apart; it has two to this power of places at most.
_MOST_BITS = 20
_ENTRY = "hash bigint, paged boolean, text string, text_sha256 string, largest bigint, ids array<bigint>"


def build_directory(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets for the places of a full directory, from each place's bytes.

    Returns the bucket of every place and the pages of every bucket.  A bucket
    is split as long as it holds more than ``capacity`` and has more than one
    place.
    """
    bits = int(math.log2(len(weights)))
    bucket, buckets = np.zeros(1, np.int64), 1
    for depth in range(bits):
        held = np.bincount(np.repeat(bucket, len(weights) >> depth), weights, buckets)
        full = held > capacity
        if not full.any():
            break
        bucket = np.repeat(bucket, 2)
        upper = full[bucket] & (np.arange(len(bucket)) % 2 == 1)
        # A bucket with a shorter prefix has several places by now and stays as it is; a full one always has one.
        new = np.cumsum(full) - 1 + buckets
        bucket = np.where(upper, new[bucket], bucket)
        buckets += int(full.sum())
    bucket = np.repeat(bucket, len(weights) // len(bucket))
    pages = np.maximum(1, np.ceil(np.bincount(bucket, weights, buckets) / capacity)).astype(np.int64)
    return bucket, pages


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text of the pages that this task owns."""
    table: dict[tuple[int, int], list[tuple[bytes, bool, list[int]]]] = {}
    for batch in batches:
        owner, key, paged, ids, texts = (batch.column(i) for i in range(5))
        for place, text in zip(zip(owner.to_pylist(), key.to_pylist()), zip(texts.cast(pa.binary()).to_pylist(), paged.to_pylist(), ids.to_pylist())):
            chain = table.setdefault(place, [])
            for known, _, members in chain:
                if known == text[0]:
                    members.append(text[2])
                    break
            else:
                chain.append((text[0], text[1], [text[2]]))
    rows = [(key, paged, text, members) for (_, key), chain in table.items() for text, paged, members in chain]
    for i in range(0, len(rows), 1000):
        part = rows[i : i + 1000]
        yield pa.record_batch(
            [
                pa.array([r[0] for r in part], pa.int64()),
                pa.array([r[1] for r in part], pa.bool_()),
                pa.array([r[2] if r[1] else None for r in part], pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(r[2]).hexdigest() for r in part], pa.string()),
                pa.array([max(r[3]) for r in part], pa.int64()),
                pa.array([r[3] for r in part], pa.list_(pa.int64())),
            ],
            ["hash", "paged", "text", "text_sha256", "largest", "ids"],
        )


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_mb: int = 32) -> DataFrame:
    """Group documents with identical text; the one with the largest key stays.

    Null counts as empty text.  Returns one row per input row: key, keep_id
    (the key that stays), group_size, kept and text_sha256.  Rows that repeat a
    key are judged alike.  ``bucket_mb`` is how much text one page holds.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("hash", F.xxhash64("text"))
    weight = F.octet_length("text") + 32
    capacity = bucket_mb << 20
    total = docs.agg(F.sum(weight)).first()[0] or 0
    bits = min(_MOST_BITS, max(2, math.ceil(math.log2(4 * total / capacity + 1))))
    place = F.shiftrightunsigned("hash", 64 - bits)
    weights = np.zeros(1 << bits)
    for row in docs.groupBy(place.alias("place")).agg(F.sum(weight).alias("weight")).toLocalIterator():
        weights[row.place] = row.weight
    bucket, pages = build_directory(weights, capacity)
    first_page = np.concatenate([[0], np.cumsum(pages)])
    directory = spark.createDataFrame(
        [(i, int(first_page[b]), int(pages[b])) for i, b in enumerate(bucket)], "place bigint, first_page bigint, pages bigint"
    )
    owned = (
        docs.withColumn("place", place)
        .join(F.broadcast(directory), "place")
        .select((F.col("first_page") + F.pmod(F.xxhash64("id"), F.col("pages"))).alias("owner"), "hash", (F.col("pages") > 1).alias("paged"), "id", "text")
        .repartitionById(int(first_page[-1]), F.col("owner").cast("int"))
    )
    path = fresh_path(spark, "text-index")
    owned.mapInArrow(_chain, _ENTRY).write.parquet(path)
    index = spark.read.schema(_ENTRY).parquet(path)

    whole = index.where(~F.col("paged")).select("ids", "text_sha256", F.col("largest").alias("keep_id"), F.size("ids").cast("bigint").alias("group_size"))
    paged = index.where("paged")
    groups = paged.groupBy("hash", "text").agg(F.max("largest").alias("keep_id"), F.sum(F.size("ids")).alias("group_size"))
    joined = paged.join(groups, ["hash", "text"]).select("ids", "text_sha256", "keep_id", "group_size")
    return whole.unionByName(joined).select(F.explode("ids").alias(key), "keep_id", "group_size", "text_sha256").select(
        key, "keep_id", "group_size", (F.col(key) == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
