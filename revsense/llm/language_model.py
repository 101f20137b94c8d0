"""N-gram language model over a corpus: counted by Spark, memory-mapped for scoring.

The model is a two-word interpolated modified Kneser-Ney model.  Counting
sends packed arrays of word pairs to shards by the hash of the first word;
each shard's owner merges them and writes sorted hash arrays to the shared
folder.  Scoring tasks memory-map those arrays, so a worker holds only the
pages that it touches, whatever the model's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.packed import rows_by_shard, to_owners
from revsense.llm.shared_files import map_array, store_array
from revsense.llm.words import Words, mix, slices, words_of
from revsense.session import fresh_path

_U = np.uint64
#: Word hashes keep their upper 48 bits.
_WORD = _U(0xFFFFFFFFFFFF0000)
_START, _END = _U(1 << 16), _U(2 << 16)
#: Pairs that a counting task gathers before it sends them on.
_PAIRS = 1_500_000
#: Arrays that a scoring task maps at a time; systems commonly allow 65,530 mappings.
_MAPPED = 20_000
_PACKED = "kind string, shard int, first binary, second binary, counts binary"


@dataclass(frozen=True)
class LanguageModel:
    """Where a model's arrays lie, and the few numbers that hold for all of it."""

    path: str
    shards: int
    tokens: int
    vocabulary: int
    texts: int
    pairs: int
    discounts: tuple[float, float, float]
    lower_discounts: tuple[float, float, float]
    lower_rest: float


def _narrow(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _wide(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view(_U)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> _U(32)) * _U(shards)) >> _U(32)


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _U(3) + (second >> _U(16)))


def _summed(keys: tuple[np.ndarray, ...], counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with their summed counts."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(new)
    return *(k[at] for k in keys), np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of each text (its words, then the end), what stands before it, and where texts begin."""
    n = np.diff(words.first)
    first = words.first + np.arange(len(n) + 1)
    token = np.full(first[-1], _END, _U)
    token[np.arange(len(words.hash)) + np.repeat(np.arange(len(n)), n)] = words.hash & _WORD
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[first[:-1]] = _START
    return before, token, first


def _packed(kind: str, shard: np.ndarray, first: np.ndarray, second: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard; the arrays are in order of shard."""
    at = np.flatnonzero(np.diff(shard, prepend=_U(2**63)))
    rows = [
        (kind, int(shard[a]), _narrow(first[a:b]), b"" if second is None else _narrow(second[a:b]), counts[a:b].astype(np.uint64).tobytes())
        for a, b in zip(at, [*at[1:], len(shard)])
    ]
    names = ["kind", "shard", "first", "second", "counts"]
    types = [pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _of_counts(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)], np.uint64)


def _count_pairs(shards: int):
    def run(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush():
            first, second = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            first, second, counts = _summed((first, second), np.ones(len(first), _U))
            return _packed("pairs", _shard(first, shards), first, second, counts)

        for _, texts in slices(batches):
            before, token, _ = _with_ends(words_of(texts))
            held.append((before, token))
            size += len(token)
            if size >= _PAIRS:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    return run


def _own_pairs(path: str, shards: int):
    """Merge a shard's pairs, write them, and pass on in how many pairs each word comes second."""

    def run(batches):
        for shard, rows in rows_by_shard(batches):
            first = np.concatenate([_wide(r["first"]) for r in rows])
            second = np.concatenate([_wide(r["second"]) for r in rows])
            first, second, counts = _summed((first, second), np.concatenate([np.frombuffer(r["counts"], _U) for r in rows]))
            key = _pair_key(first, second)
            order = np.argsort(key)
            store_array(f"{path}/pairs/{shard}", key[order])
            store_array(f"{path}/pair_counts/{shard}", counts[order].astype(np.uint32))
            at = np.flatnonzero(np.diff(first, prepend=_U(0)))
            total = np.add.reduceat(counts, at)
            store_array(f"{path}/words/{shard}", first[at])
            store_array(f"{path}/word_counts/{shard}", total)
            few = [np.add.reduceat((counts == k).astype(np.uint32), at) for k in (1, 2)]
            many = np.add.reduceat((counts > 2).astype(np.uint32), at)
            store_array(f"{path}/followers/{shard}", np.stack([*few, many], axis=1).astype(np.uint32))
            second, pairs = _summed((second,), np.ones(len(second), _U))
            yield _packed("words", _shard(second, shards), second, None, pairs)
            whole = np.array([counts.sum(), len(at), len(counts), total[first[at] == _START].sum()], _U)
            yield _packed("numbers", np.array([shard], _U), first[:1], None, whole[:1]).set_column(
                4, "counts", pa.array([np.concatenate([whole, _of_counts(counts)]).tobytes()], pa.binary())
            )

    return run


def _own_words(path: str):
    """Write in how many distinct pairs each word comes second; return the totals of both steps."""

    def run(batches):
        for shard, rows in rows_by_shard(batches):
            words = [r for r in rows if r["kind"] == "words"]
            numbers = [r["counts"] for r in rows if r["kind"] == "numbers"]
            second, pairs = np.zeros(0, _U), np.zeros(0, _U)
            if words:
                second, pairs = _summed(
                    (np.concatenate([_wide(r["first"]) for r in words]),),
                    np.concatenate([np.frombuffer(r["counts"], _U) for r in words]),
                )
            store_array(f"{path}/seconds/{shard}", second)
            store_array(f"{path}/second_pairs/{shard}", pairs)
            whole = sum((np.frombuffer(x, _U) for x in numbers), np.zeros(8, _U))
            some = np.concatenate([whole, _of_counts(pairs), [_U((pairs > 2).sum())]]).astype(np.int64)
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([some.tolist()], pa.list_(pa.int64()))], ["shard", "totals"])

    return run


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts of 1, 2 and more, from how many counts are 1 to 4.

    Without counts of 1 they cannot be estimated.  They are then half of the
    least count each, so that something is always left for what was never seen.
    """
    if not n[0]:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] else 0.0 for k in range(3)]
    return tuple(min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw))


def fit_language_model(docs: DataFrame, text: str = "text", shard_mb: int = 12) -> LanguageModel:
    """Count all word pairs of ``docs`` and write the model to the shared folder.

    Words are runs of non-space characters, A-Z lower-cased; each text ends
    with an end token.  A null text counts as empty; without any text the
    model is empty and gives every token the same probability.  ``shard_mb``
    is about how much text one shard's pairs come from.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(text).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / (shard_mb << 20)))
    path = fresh_path(spark, "language-model")
    pairs = docs.mapInArrow(_count_pairs(shards), _PACKED)
    seconds = to_owners(pairs, shards).mapInArrow(_own_pairs(path, shards), _PACKED)
    totals = to_owners(seconds, shards).mapInArrow(_own_words(path), "shard int, totals array<bigint>")
    sums = totals.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n"))
    n = {r.pos: r.n for r in sums.collect()}
    n = [int(n.get(i, 0)) for i in range(13)]
    lower = _discounts(n[8:12])
    rest = (lower[0] * n[8] + lower[1] * n[9] + lower[2] * n[12]) / n[2] if n[2] else 1.0
    # Every word stands first in a pair as often as it occurs; the start stands first too, the end never.
    return LanguageModel(path, shards, n[0], n[1], n[3], n[2], _discounts(n[4:8]), lower, rest)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of sorted ``wanted`` values in a sorted array, and which are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Arrays:
    """A model's arrays, mapped as they are needed; those mapped first go first."""

    def __init__(self, model: LanguageModel):
        self.model, self.open = model, {}

    def of(self, name: str, shard: int, dtype) -> np.ndarray:
        if (name, shard) not in self.open:
            if len(self.open) >= _MAPPED:
                del self.open[next(iter(self.open))]
            self.open[name, shard] = _mapped(f"{self.model.path}/{name}/{shard}", dtype)
        return self.open[name, shard]

    def by_shard(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Runs of sorted hashes that belong to one shard."""
        shard = _shard(hashes, self.model.shards)
        at = np.flatnonzero(np.diff(shard, prepend=_U(2**63)))
        yield from ((int(shard[a]), a, b) for a, b in zip(at, [*at[1:], len(shard)]))

    def counts(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of sorted words: how often each stands first in a pair, and its weight for the shorter model."""
        count, rest = np.zeros(len(word)), np.ones(len(word))
        for shard, a, b in self.by_shard(word):
            at, known = _find(self.of("words", shard, _U), word[a:b])
            at = at[known]
            total = self.of("word_counts", shard, _U)[at].astype(float)
            followers = self.of("followers", shard, np.uint32).reshape(-1, 3)[at]
            count[a:b][known] = total
            rest[a:b][known] = followers @ np.array(self.model.discounts) / total
        return count, rest

    def alone(self, word: np.ndarray) -> np.ndarray:
        """The probability of each of the sorted words by the number of distinct words before it."""
        m = self.model
        out = np.full(len(word), m.lower_rest / (m.vocabulary + 1))
        for shard, a, b in self.by_shard(word):
            at, known = _find(self.of("seconds", shard, _U), word[a:b])
            pairs = self.of("second_pairs", shard, _U)[at[known]].astype(int)
            out[a:b][known] += (pairs - np.array([0, *m.lower_discounts])[np.minimum(pairs, 3)]) / m.pairs
        return out

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often each pair occurs, less its discount; the first words are sorted."""
        out, key = np.zeros(len(first)), _pair_key(first, second)
        for shard, a, b in self.by_shard(first):
            order = np.argsort(key[a:b])
            at, known = _find(self.of("pairs", shard, _U), key[a:b][order])
            count = self.of("pair_counts", shard, np.uint32)[at[known]].astype(int)
            out[a + order[known]] = count - np.array([0, *self.model.discounts])[np.minimum(count, 3)]
        return out


def _mapped(uri: str, dtype) -> np.ndarray:
    """A shard that got no word has no file."""
    try:
        return map_array(uri, dtype)
    except FileNotFoundError:
        return np.zeros(0, dtype)


_SCORED = "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _score(model: LanguageModel):
    def run(batches):
        arrays = _Arrays(model)
        for batch, texts in slices(batches):
            before, token, first = _with_ends(words_of(texts))
            word, place = np.unique(np.concatenate([before, token]), return_inverse=True)
            count, rest = arrays.counts(word)
            count[word == _END] = model.texts
            alone = arrays.alone(word)
            b, t = place[: len(token)], place[len(token) :]
            order = np.argsort(b, kind="stable")
            pair = np.empty(len(token))
            pair[order] = arrays.pairs(before[order], token[order])
            chance = pair / np.maximum(count[b], 1) + rest[b] * alone[t]
            base = np.log10((count[t] + 1) / (model.tokens + model.vocabulary + 1))
            sums = [np.add.reduceat(x, first[:-1]) for x in ((count[t] > 0).astype(int), base, np.log10(chance))]
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(first)), *(pa.array(x) for x in sums)],
                ["id", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under the model, with its perplexity per token.

    ``base_score`` is the score under single-word counts with one added to
    each.  A null or empty text has one token, the end.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    scored = rows.mapInArrow(_score(model), _SCORED)
    return scored.withColumnRenamed("id", key).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out_by_key(key: str, parts: int, part: int) -> Column:
    """True for the rows whose key, as text, has this CRC-32 remainder."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model of the six sevenths that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = held_out_by_key("doc_id", 7, 2)
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
