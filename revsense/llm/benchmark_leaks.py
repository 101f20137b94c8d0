"""Find benchmark passages in documents, also with some words replaced.

Seeds with fixed gaps are hashed at every word of the benchmark and of the
documents: a gap lets one replaced word pass.  Around each seed that both have,
the words are compared in line, and a passage counts as leaked when enough of
them are equal.  The benchmark is compared in blocks of bounded size, so it may
be of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.words import ALPHANUMERIC, Words, mix, slices, stream, texts_of, words_of

#: Places that a seed takes from a run of words.  Together they meet every 8 to 15 words of which a fifth is replaced.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
_FILTER_BITS = 24
#: Text of benchmark items that is compared at a time, about; a longer item is a block of its own.
_BLOCK_BYTES = 16 << 20


class _Passages(NamedTuple):
    """Words of a block of benchmark items, and its seeds in order of hash."""

    ids: np.ndarray
    first: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def _seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, text and word number of every seed that lies within a text; a text too short for any is one seed."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for k, places in enumerate(SEEDS):
        n = len(words.hash) - places[-1]
        if n <= 0:
            continue
        total = np.full(n, k, np.uint64)
        for place, weight in zip(places, stream(3 + k, len(places))):
            total += words.hash[place : place + n] * weight
        whole = owner[:n] == owner[places[-1] :]
        yield mix(total[whole]), owner[:n][whole], np.flatnonzero(whole)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size <= SEEDS[0][-1]))
    total = len(SEEDS) + size[short].astype(np.uint64)
    for place, weight in enumerate(stream(3 + len(SEEDS), SEEDS[0][-1])):
        there = size[short] > place
        total[there] += words.hash[words.first[short[there]] + place] * weight
    yield mix(total), short, words.first[short]


def _prepared(ids: list[int], texts: list[str]) -> _Passages:
    words = words_of(texts_of(pa.array(texts, pa.string())), ALPHANUMERIC)
    seeds, item, place = (np.concatenate(x) for x in zip(*_seeds(words)))
    order = np.argsort(seeds, kind="stable")
    table = np.zeros(1 << _FILTER_BITS, bool)
    table[seeds[order] >> np.uint64(64 - _FILTER_BITS)] = True
    return _Passages(np.array(ids, np.int64), words.first, words.hash, seeds[order], item[order], place[order], table)


def _hits(words: Words, block: _Passages) -> np.ndarray:
    """Distinct (text, item, offset between their words) where a seed meets."""
    found = [np.zeros((0, 3), np.int64)]
    for seed, owner, place in _seeds(words):
        maybe = np.flatnonzero(block.filter[seed >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(block.seeds, seed[maybe])
        many = np.searchsorted(block.seeds, seed[maybe], side="right") - low
        own = np.repeat(maybe, many)
        at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        found.append(np.stack([owner[own], block.item[at], place[own] - block.place[at]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _compared(broadcast, window: int, share: float, exact_below: int):
    def run(batches):
        block: _Passages = broadcast.value
        for batch, texts in slices(batches):
            words = words_of(texts, ALPHANUMERIC)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for text, item, offset in _hits(words, block).tolist():
                begin, end = block.first[item], block.first[item + 1]
                size = min(window, end - begin)
                low = max(begin, words.first[text] - offset)
                high = min(end, words.first[text + 1] - offset)
                if high - low < size:
                    continue
                equal = np.concatenate([[0], np.cumsum(block.words[low:high] == words.hash[low + offset : high + offset])])
                runs = equal[size:] - equal[:-size]
                at = int(runs.argmax())
                if runs[at] >= (share if size >= exact_below else 1) * size:
                    new = (runs[at] / size, int(low + offset + at - words.first[text]), int(equal[-1]))
                    best[text, item] = max(best.get((text, item), new), new, key=lambda x: (x[2], x[0], -x[1]))
            keys = sorted(best)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array([k[0] for k in keys], pa.int64())),
                    pa.array([int(block.ids[k[1]]) for k in keys], pa.int64()),
                    pa.array([best[k][1] for k in keys], pa.int64()),
                    pa.array([best[k][2] for k in keys], pa.int64()),
                    pa.array([float(best[k][0]) for k in keys], pa.float64()),
                ],
                ["doc", "item_id", "first_word", "equal_words", "similarity"],
            )

    return run


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 15,
    share: float = 0.8,
    exact_below: int = 8,
    block_items: int = 50_000,
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A passage is ``window`` words in line with the item's words (all of a
    shorter item) of which at least ``share`` are equal; words are letters and
    digits in lower case.  Items of fewer than ``exact_below`` words must stand
    there word for word, and those of fewer than five must be the whole document.
    Items without words match nothing.  Of equally good passages the first
    counts.  Returns one row for each
    document and item: key, item_id, first_word (of the best passage),
    equal_words and similarity; a document without leaks has no row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.lower(F.col(text).cast("string")).alias("text"))
    new = {"item_id": "bigint", "first_word": "bigint", "equal_words": "bigint", "similarity": "double"}
    schema = rows.select("doc", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()]).schema
    found = spark.createDataFrame([], schema)
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col(item).cast("bigint"), F.lower(F.col(item_text).cast("string"))).dropna()

    def compared():
        block = spark.sparkContext.broadcast(_prepared(ids, texts))
        return found.unionByName(rows.mapInArrow(_compared(block, window, share, exact_below), schema))

    for number, words in items.toLocalIterator():
        ids.append(number)
        texts.append(words)
        size += len(words)
        if len(ids) >= block_items or size >= _BLOCK_BYTES:
            found = compared()
            ids, texts, size = [], [], 0
    if ids:
        found = compared()
    return found.withColumnRenamed("doc", key)


def without_leaks(docs: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that have no leaked passage, with all their columns."""
    return docs.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return benchmark_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
