"""Rank documents for text queries by the words they share, with the best matches found early.

Documents are read once: each keeps its length and how often it has the words
of the queries.  Tasks then turn their documents into impact lists, one for
each word, with the documents that gain most from it first, and search them by
the best position algorithm: read all lists of a query from the top, score
every document met by direct access to the other lists, and remember which
positions have been seen that way.  No unseen document can gain more from a word
than the last document of the unbroken run of seen positions at the top of its
list.  Once these gains add up to strictly less than the k-th best score, the
best k of the task are known, ties included; the best of all tasks are merged.

Scores are BM25 in whole numbers (see ``search``), so every machine ranks alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.llm.words import ALPHANUMERIC, slices, texts_of, words_of
from revsense.session import fresh_path

#: Queries with about so many characters of text are searched together; more queries take more passes.
QUERY_BYTES = 1 << 24
#: A task searches its documents in runs with about so many list entries.
RUN_ENTRIES = 1 << 21

_SCALE = 1_000_000_000


class Queries(NamedTuple):
    """Words of several queries: query i asks for ``word[first[i]:first[i + 1]]``, each ``times`` times."""

    ids: list
    first: np.ndarray
    word: np.ndarray
    times: np.ndarray
    hashes: np.ndarray


def _count_pairs(owner: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, word) pairs in order, and how often each occurs."""
    pairs, times = np.unique(owner * (words + 1) + word, return_counts=True)
    return *np.divmod(pairs, words + 1), times


def read_queries(ids: list, texts: pa.Array) -> Queries:
    """Number the distinct words of the queries and count each query's."""
    words = words_of(texts_of(texts), ALPHANUMERIC)
    hashes, number = np.unique(words.hash, return_inverse=True)
    query = np.repeat(np.arange(len(ids)), np.diff(words.first))
    query, word, times = _count_pairs(query, number, len(hashes))
    return Queries(ids, np.searchsorted(query, np.arange(len(ids) + 1)), word, times, hashes)


def word_counts(docs: DataFrame, hashes: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with a word: (doc, size, words, counts) with the searched words that it has.

    Words are compared by 64-bit hashes.
    """

    table = np.append(hashes, np.uint64(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            found = words_of(texts, ALPHANUMERIC)
            size = np.diff(found.first)
            at = np.searchsorted(hashes, found.hash)
            known = (table[at] == found.hash) & (at < len(hashes))
            doc, word, times = _count_pairs(np.repeat(np.arange(len(size)), size)[known], at[known], len(hashes))
            ends = pa.array(np.searchsorted(doc, np.arange(len(size) + 1)), pa.int32())
            out = pa.record_batch(
                [
                    batch.column(0),
                    pa.array(size, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(word, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                ],
                ["doc", "size", "words", "counts"],
            )
            yield out.filter(pa.array(size > 0))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc long, size long, words array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of one run of documents, with direct access by document."""

    def __init__(self, words: int, word: np.ndarray, doc: np.ndarray, gain: np.ndarray, docs: int):
        order = np.lexsort((doc, -gain, word))
        self.doc, self.gain, self.docs = doc[order], gain[order], docs
        self.start = np.searchsorted(word[order], np.arange(words + 1))
        key = word[order].astype(np.int64) * docs + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]

    def _access(self, words: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document stands in each word's list; -1 where it does not."""
        if not len(self.key):
            return np.full((len(words), len(docs)), -1)
        wanted = words[:, None].astype(np.int64) * self.docs + docs
        at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
        return np.where(self.key[at] == wanted, self.place[at], -1)

    def best(self, words: np.ndarray, times: np.ndarray, k: int, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest scores above 0 and these scores; ties go to the least ``number``."""
        start, end = self.start[words], self.start[words + 1]
        filled = start < end
        words, times, start, end = words[filled], times[filled], start[filled], end[filled]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Entries of the query's lists that were seen, list after list, with a sentinel after each.
        offset = np.concatenate([[0], np.cumsum(end - start + 1)])
        seen = np.zeros(offset[-1], bool)
        position, step = start.copy(), k
        while len(words):
            # Sorted access: the next entries of every list, after its unbroken run of seen ones.
            reach = np.minimum(position + step, end)
            length = reach - position
            entries = np.repeat(position - np.cumsum(length) + length, length) + np.arange(length.sum())
            new = np.unique(self.doc[entries])
            new = new[~np.isin(new, found, assume_unique=True)]
            # Direct access: all other lists of these documents.
            places = self._access(words, new)
            gains = np.where(places >= 0, self.gain[places], 0) * times[:, None]
            row, column = np.nonzero(places >= 0)
            seen[places[row, column] - start[row] + offset[row]] = True
            found, scores = np.concatenate([found, new]), np.concatenate([scores, gains.sum(0)])
            # Best position: the first entry of each list that was not seen yet.
            position = np.array([p + int(seen[o + p - s : stop].argmin()) for p, s, o, stop in zip(position, start, offset, offset[1:])])
            if (position == end).all():
                break
            bound = (self.gain[position - 1] * times)[position < end].sum()
            if len(scores) >= k and bound < np.partition(scores, -k)[-k]:
                break
            step *= 2
        kept = np.flatnonzero(scores > 0)
        kept = kept[np.lexsort((number[found[kept]], -scores[kept]))[:k]]
        return found[kept], scores[kept]


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: (query, rank, doc, score).

    Words are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased.  With N documents that have words, L words in them and n in
    one, a word held by df documents weighs w = floor(1000 ln((2N + 2) / (2 df + 1))),
    and tf places in a document give w * ((10**9 tf) div (1000 tf + 12 m)), where
    m = 75 + (25 n N) div L.  A query's repeated words count each time.  Equal
    scores are ranked by ascending document id.

    Null and empty documents and queries match nothing.  Repeated document rows
    are documents of their own; of query rows with one id, the one with the
    least text counts, and those without an id are left out.  Other columns are
    ignored, whatever their names.
    """
    spark = docs.sparkSession
    asked = (
        queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
        .where("query IS NOT NULL AND text IS NOT NULL")
        .groupBy("query")
        .agg(F.min("text").alias("text"))
    )
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES) or 1
    out = None
    for part in range(passes):
        # About QUERY_BYTES of queries go to the tasks at a time.
        own = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == part).toArrow()
        found = _search_some(spark, docs, read_queries(own["query"].to_pylist(), own["text"].combine_chunks()), k, doc_id, text)
        out = found if out is None else out.unionByName(found)
    return out.select(F.col("query").cast(queries.schema[query_id].dataType).alias("query"), "rank", "doc", "score")


def _search_some(spark: SparkSession, docs: DataFrame, queries: Queries, k: int, doc_id: str, text: str) -> DataFrame:
    path = fresh_path(spark, "word_counts")
    word_counts(docs, queries.hashes, doc_id, text).write.parquet(path)
    counts = spark.read.parquet(path)
    total, length = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weight = np.zeros(len(queries.hashes), np.int64)
    # One row for each word of the queries.
    for word, df in counts.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        weight[word] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))

    def best(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        number, size = rows["doc"].to_numpy(), rows["size"].to_numpy()
        words, times = (rows[c].combine_chunks() for c in ("words", "counts"))
        doc = np.repeat(np.arange(len(number)), words.value_lengths().to_numpy(zero_copy_only=False))
        word, tf = words.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        m = 75 + np.array([25 * n * total // length for n in size.tolist()], np.int64)
        gain = weight[word] * (_SCALE * tf // (1000 * tf + 12 * m[doc]))
        lists = ImpactLists(len(weight), word, doc, gain, len(number))
        for i, query in enumerate(queries.ids):
            own = slice(queries.first[i], queries.first[i + 1])
            found, scores = lists.best(queries.word[own], queries.times[own], k, number)
            if len(found):
                yield pa.record_batch(
                    [pa.array([str(query)] * len(found)), pa.array(number[found]), pa.array(scores)], ["query", "doc", "score"]
                )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column(2).flatten()) + batch.num_rows
            if entries > RUN_ENTRIES:
                yield from best(held)
                held, entries = [], 0
        if entries:
            yield from best(held)

    found = counts.mapInArrow(find, "query string, doc long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return search(docs, items).select(F.col("query").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
