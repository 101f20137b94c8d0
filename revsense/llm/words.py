"""Vectorised words, word hashes and shingles of whole Arrow text columns.

Operators that must look at every word of a large corpus run inside
``mapInArrow``.  The helpers here work on the UTF-8 bytes of many texts at
once with NumPy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, to bound memory (a longer text is a slice of its own).
SLICE_BYTES = 1 << 20

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every output bit depends on every input bit."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values; the same on every machine."""
    return mix((np.arange(1, n + 1, dtype=_U) + _U(seed << 20)) * _U(0x9E3779B97F4A7C15))


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = stream(1, 256)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at white space (space, tab, line feed, vertical tab, form feed, carriage return).
NOT_SPACE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes of words made of digits, letters and all characters outside ASCII.
ALPHANUMERIC = np.array([chr(i).isalnum() or i > 127 for i in range(256)])

_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


class Texts(NamedTuple):
    """The bytes of several texts, one after another; text i is ``data[at[i]:at[i + 1]]``."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Words of several texts in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """Bytes of a string column; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    if data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(n + 1, np.int64))
    return Texts(np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows with about SLICE_BYTES of text each."""
    for batch in batches:
        texts = texts_of(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(texts.at, texts.at[row] + SLICE_BYTES, side="right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            lo, hi = texts.at[row], texts.at[stop]
            yield batch.slice(row, stop - row), Texts(texts.data[lo:hi], texts.at[row : stop + 1] - lo)
            row = stop


def words_of(texts: Texts, within: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of the bytes marked in ``within``, A-Z lower-cased, with a 64-bit hash each."""
    data, at = texts
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(at), np.int64), np.zeros(0, _U))
    if lower:
        data = LOWER[data]
    inside = within[data]
    filled = at[:-1] < at[1:]
    before = np.empty(n, bool)
    before[1:] = inside[:-1]
    before[at[:-1][filled]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[:-1] = inside[1:]
    after[at[1:][filled] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    up, down = powers(n)
    total = np.zeros(n + 1, _U)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    return Words(start, end, np.searchsorted(start, at), mix((total[end] - total[start]) * down[start]))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's runs begin.

    A text with fewer words has one run: all of its words.  A text without
    words has none.
    """
    n = np.diff(words.first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    if not first[-1]:
        return np.zeros(0, _U), first
    padded = np.concatenate([words.hash, np.zeros(size, _U)])
    places = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], runs)
    weights = stream(2, size)
    out = np.zeros(first[-1], _U)
    for k in range(size):
        out += padded[places + k] * weights[k]
    for i in np.flatnonzero((n > 0) & (n < size)):
        own = words.hash[words.first[i] : words.first[i + 1]]
        out[first[i]] = (own * weights[: len(own)]).sum(dtype=_U) + _U(len(own))
    return mix(out), first
