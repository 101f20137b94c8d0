"""Encode texts with a byte-level byte-pair tokenizer, and decode them again.

The tokenizer comes from the file format of the ``tokenizers`` library and is
only read, never trained.  Each distinct word is merged on its own.  A short
word holds its parts and, in one contiguous array, the rank of every two
neighbours: the array is scanned for the least rank, the boundary there is
deleted and the ranks beside it are refreshed, until no neighbours can be
merged.  Words of one length do so together, as the rows of a matrix.  Scanning
is quadratic in a word's length, so words beyond ``LONG_WORD`` bytes find the
least rank in a heap instead.

Ids and texts equal those of the library, special tokens inside a text included.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers cut a text into words; letters, the most frequent case, are tried first.
WORD = r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s++"
#: Longest word, in bytes, whose ranks are scanned; the result is the same for every value.
LONG_WORD = 64
#: Words whose ids a worker remembers, and characters of text that are cut into words at a time.
REMEMBERED = 700_000
AT_A_TIME = 1 << 21

_NEVER = np.int64(1 << 62)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens of a byte-level tokenizer.

    ``ids`` numbers the parts of words, ``merges`` lists the pairs of ids that
    may be merged, best first, with the id that they become, and ``special``
    holds the tokens that are cut out of a text first.
    """

    #: Hash of the tokenizer file; vocabularies are equal when it is.
    digest: str
    ids: dict[bytes, int] = field(compare=False)
    merges: np.ndarray = field(compare=False)
    special: dict[str, int] = field(compare=False)

    @cached_property
    def pieces(self) -> list[bytes]:
        """The bytes of each id."""
        known = {i: part for part, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def _sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.merges[:, 0] * len(self.pieces) + self.merges[:, 1]
        order = np.argsort(keys)
        return np.append(keys[order], _NEVER), np.append(order, _NEVER)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {(a, b): rank for rank, (a, b, _) in enumerate(self.merges.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours; those that cannot be merged come last."""
        keys, ranks = self._sorted_pairs
        key = left * len(self.pieces) + right
        at = np.searchsorted(keys, key)
        return np.where(keys[at] == key, ranks[at], _NEVER)

    def merge_short(self, parts: np.ndarray) -> list[bytes]:
        """The ids, as int32 bytes, of words of one length; ``parts`` has a row of byte ids for each."""
        out: list[bytes] = [b""] * len(parts)
        rows = np.arange(len(parts))
        ranks = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            n = parts.shape[1]
            place = ranks.argmin(1) if n > 1 else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), place] if n > 1 else np.full(len(rows), _NEVER)
            done = least == _NEVER
            for row, ids in zip(rows[done].tolist(), parts[done].astype(np.int32)):
                out[row] = ids.tobytes()
            left = ~done
            rows, parts, ranks, place, least = rows[left], parts[left], ranks[left], place[left], least[left]
            if not len(rows):
                break
            # Delete the boundary: two parts become one, and the rank between them goes.
            each = np.arange(len(rows))
            parts[each, place] = self.merges[least, 2]
            parts = parts[np.arange(n) != place[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != place[:, None]].reshape(len(rows), n - 2)
            # Refresh the ranks on both sides of the new part.
            for own, at in ((place > 0, place - 1), (place < n - 2, place)):
                r, c = each[own], at[own]
                ranks[r, c] = self.ranks(parts[r, c], parts[r, c + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """The ids of one word, found with a heap of ranks."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n, rank_of, merges = len(ids), self._rank_of, self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [(rank_of[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in rank_of]
        heapq.heapify(waiting)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j == n or ids[j] != b:
                continue
            ids[i], ids[j] = int(merges[rank, 2]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (pair := (ids[k], ids[after[k]])) in rank_of:
                    heapq.heappush(waiting, (rank_of[pair], k, *pair))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word as int32 bytes."""
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        found = {}
        for n in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == n).tolist()
            if n > LONG_WORD:
                ids = [self.merge_long(coded[i]) for i in own]
            else:
                data = np.frombuffer(b"".join([coded[i] for i in own]), np.uint8)
                ids = self.merge_short(self.byte_ids[data].reshape(-1, n))
            found.update(zip([words[i] for i in own], ids))
        return found


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file that the driver can open.

    Only plain byte-level byte-pair tokenizers are read: others, and special
    tokens that also take white space around them, are an error.
    """
    with open(path, "rb") as source:
        content = source.read()
    spec = json.loads(content)
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    special = spec["added_tokens"]
    plain = (
        model["type"] == "BPE"
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space")
        and not spec["normalizer"]
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)
    )
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
    byte = byte_characters()
    names = {t["content"] for t in special}

    def part(token: str) -> bytes:
        return bytes(byte[c] for c in token)

    ids = {part(t): i for t, i in model["vocab"].items() if t not in names}
    pairs = [[part(t) for t in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    return Vocabulary(
        hashlib.sha256(content).hexdigest(),
        ids,
        np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64).reshape(-1, 3),
        {t["content"]: t["id"] for t in special},
    )


class Encoder:
    """Gives texts their ids and remembers the ids of words that it met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(WORD)
        # The longest of several special tokens that begin at one place is meant.
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, names))})") if names else None

    def _ids(self, cut: list[list[str]]) -> list[bytes]:
        """The ids of several lists of words."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(cut)))
        self.known.update(self.vocabulary.merge(list(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def _long(self, text: str) -> bytes:
        words, out = (m.group() for m in self.words.finditer(text)), []
        while some := list(islice(words, AT_A_TIME // 4)):
            out += self._ids([some])
        return b"".join(out)

    def _ordinary(self, texts: list[str]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            if len(text) > AT_A_TIME or size > AT_A_TIME:
                yield from self._ids(held)
                held, size = [], 0
            if len(text) > AT_A_TIME:
                yield self._long(text)
            else:
                held.append(self.words.findall(text))
                size += len(text)
        yield from self._ids(held)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as int32 bytes."""
        if self.special is None:
            return list(self._ordinary(texts))
        # Every second piece of a text is a special token.
        cut = [self.special.split(text) for text in texts]
        ordinary = self._ordinary([piece for pieces in cut for piece in pieces[::2]])
        special = self.vocabulary.special
        return [
            b"".join([np.int32(special[p]).tobytes() if i % 2 else next(ordinary) for i, p in enumerate(pieces)])
            for pieces in cut
        ]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this worker, which later tasks go on with."""
    return Encoder(vocabulary)


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array of integers.

    A null or empty text has no ids.  Texts of any length are encoded whole;
    a column that already has the name ``ids`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = worker_encoder(vocabulary).encode([t or "" for t in texts.to_pylist()])
        ends = np.cumsum([0, *(len(f) // 4 for f in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return docs.withColumn(ids, encode(F.col(text)))


def with_decoded_text(rows: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids, special tokens included.

    Null and empty arrays give an empty text, and ids that the vocabulary lacks
    give nothing.  Bytes that are no UTF-8 become U+FFFD.
    """
    unknown = len(vocabulary.pieces)
    pieces = [*vocabulary.pieces, b""]

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        flat = column.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False))])
        flat = np.where((flat >= 0) & (flat < unknown), flat, unknown).astype(np.int64)
        found = (b"".join(map(pieces.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:]))
        return pa.array([text.decode("utf-8", "replace") for text in found], pa.string())

    return rows.withColumn(text, decode(F.col(ids)))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode all documents; per document, the number of tokens and hashes of the ids and of the text.

    ``tokenizer`` names the tokenizer file; without it, it is the 50,000-token
    byte-level one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = with_decoded_text(with_token_ids(docs, vocabulary).drop("text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
