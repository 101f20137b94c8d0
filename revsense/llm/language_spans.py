"""Label the languages of texts, mixed ones span by span.

A word's letters give each language a score by the frequencies of three-byte
sequences, and its script rules out languages that do not use it.  The best
path through a text's words, with a penalty for each switch of language, then
labels its spans.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.words import LOWER, Texts, slices

UNKNOWN = "und"
#: First code points of blocks of one script: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, scripts
#: of India, Thai and neighbours, Georgian, Hangul letters, other, Greek extended, other, kana, other, Han, other, Hangul, other.
SCRIPT_RANGES = (0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0)
_CELLS = 1 << 16
_SEGMENT = 64


@dataclass(frozen=True)
class LanguageLabels:
    """Log frequencies by (language, sequence), and which scripts each language uses."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _lettered(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes with a space for every other than a letter and after each text; words and their scripts."""
    data = np.insert(LOWER[texts.data], texts.at[1:], 32)
    at = texts.at + np.arange(len(texts.at))
    data[~_letters()[data] & (data < 128)] = 32
    head = np.flatnonzero(data >= 0xC0)
    lead, ahead = data[head].astype(np.int64), np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64) & 63
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = np.where(size == 2, lead & 31, np.where(size == 3, lead & 15, lead & 7))
    for k in (1, 2, 3):
        code = np.where(size > k, code << 6 | ahead[head + k], code)
    other = ~_letters()[np.minimum(code, 0x10FFFF)]
    for k in range(4):
        data[head[other & (size > k)] + k] = 32
    word = data != 32
    start = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    end = np.flatnonzero(word & ~np.concatenate([word[1:], [False]])) + 1
    first_code = np.zeros(len(data) + 1, np.int64)
    first_code[head] = code
    script = np.searchsorted(SCRIPT_RANGES, first_code[start], side="right") - 1
    return data, start, end, np.searchsorted(start, at), script


def _sequences(data: np.ndarray) -> np.ndarray:
    """A cell for each three bytes that end at a place and lie in one word, with a space on either side."""
    key = data.astype(np.uint32)
    last, before = key.copy(), np.full_like(key, 32)
    last[1:], last[0] = key[:-1], 32
    before[2:] = key[:-2]
    before[last == 32] = 32
    return ((before << 16 | last << 8 | key) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each sequence and, in the cells after those, each script."""
    counts: dict[str, np.ndarray] = {}
    for batch, texts in slices(batches):
        data, start, end, first, script = _lettered(texts)
        cells = _sequences(data)
        inside = (data != 32) | np.concatenate([[False], data[:-1] != 32])
        at = texts.at + np.arange(len(texts.at))
        for i, lang in enumerate(batch.column(1).to_pylist()):
            total = counts.setdefault(lang, np.zeros(_CELLS + len(SCRIPT_RANGES), np.int64))
            own = slice(at[i], at[i + 1])
            total[:_CELLS] += np.bincount(cells[own][inside[own]], minlength=_CELLS)
            total[_CELLS:] += np.bincount(script[first[i] : first[i + 1]], minlength=len(SCRIPT_RANGES))
    for lang, total in counts.items():
        cell = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(cell), pa.string()), pa.array(cell), pa.array(total[cell])], ["lang", "cell", "n"])


def fit_language_labels(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = 5000) -> LanguageLabels:
    """Learn from labelled texts; rows without text or label are left out.

    ``sample`` bounds the texts taken of each language (about; chosen by a hash of the text).
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    known = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(known))
    scores = np.zeros((len(languages), _CELLS), np.float32)
    scripts = np.zeros((len(SCRIPT_RANGES), len(languages)))
    if languages:
        share = F.element_at(F.create_map(*[F.lit(x) for k, n in known.items() for x in (k, sample / n)]), F.col("lang"))
        chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
        sums = chosen.mapInArrow(_counted, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
        for i, language in enumerate(languages):
            own = sums[sums.lang == language]
            full = np.zeros(_CELLS + len(SCRIPT_RANGES))
            full[own.cell] = own.n
            scores[i] = np.log((full[:_CELLS] + 0.5) / (full[:_CELLS].sum() + 0.5 * _CELLS))
            scripts[:, i] = full[_CELLS:] / max(full[_CELLS:].sum(), 1)
    return LanguageLabels(languages, scores, scripts > 0.001)


def _walk(best: np.ndarray, scores: np.ndarray, start: np.ndarray, length: np.ndarray, penalty: float, back: np.ndarray | None = None) -> np.ndarray:
    """Take ``best`` scores by label (last axis) through one segment of words each; ``back`` gets the label before each word's."""
    labels, shape = np.arange(scores.shape[1]), (-1,) + (1,) * (best.ndim - 2) + (scores.shape[1],)
    order = np.argsort(-length, kind="stable")
    best, start, longest = best[order], start[order], -length[order]
    for t in range(length.max(initial=0)):
        live = np.searchsorted(longest, -t)
        now, words = best[:live], start[:live] + t
        switched = now.max(axis=-1, keepdims=True) - penalty
        if back is not None:
            back[words] = np.where(now >= switched, labels, now.argmax(axis=-1)[..., None])
        best[:live] = np.maximum(now, switched) + scores[words].reshape(shape)
    out = np.empty_like(best)
    out[order] = best
    return out


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word when each change of label within a text costs ``penalty``.

    ``scores`` has a row for each word; text i has rows ``first[i]`` to
    ``first[i + 1]``.  Long texts are cut into segments, walked side by side for
    each label before them; joining these tells the label before each segment,
    and a second walk from there finds the path.  Of equal paths, the one that
    keeps its label wins, then the one with the smaller label.  Memory grows with
    words times labels.
    """
    n, kinds = scores.shape
    if not n:
        return np.zeros(0, np.int64)
    size = max(_SEGMENT, kinds)
    segments = -(-np.diff(first) // size)
    own = np.concatenate([[0], np.cumsum(segments)])
    start = np.repeat(first[:-1] - own[:-1] * size, segments) + np.arange(own[-1]) * size
    length = np.minimum(size, np.repeat(first[1:], segments) - start)
    opening = np.zeros(own[-1], bool)
    opening[own[:-1][segments > 0]] = True
    later = np.flatnonzero(~opening)
    unless = np.where(np.eye(kinds, dtype=bool), 0.0, -np.inf)
    through = _walk(np.repeat(unless[None], len(later), axis=0), scores, start[later], length[later], penalty)
    row = np.cumsum(~opening) - 1

    # Join the segments of each text, then go back through them.
    texts = np.argsort(-segments, kind="stable")
    many = -segments[texts]
    total, before = np.zeros((len(texts), kinds)), np.zeros((len(later), kinds), np.int64)
    begun = own[:-1][segments > 0]
    total[segments > 0] = _walk(np.zeros((len(begun), kinds)), scores, start[begun], length[begun], penalty)
    for j in range(1, segments.max()):
        live = texts[: np.searchsorted(many, -j)]
        at = row[own[live] + j]
        whole = total[live][:, :, None] + through[at]
        before[at] = whole.argmax(axis=1)
        total[live] = whole.max(axis=1)
    last, leave = total.argmax(axis=1), np.zeros(own[-1], np.int64)
    enter = np.zeros((own[-1], kinds))
    for j in range(segments.max() - 1, -1, -1):
        live = texts[: np.searchsorted(many, -j)]
        leave[own[live] + j] = last[live]
        if j:
            last[live] = before[row[own[live] + j], last[live]]
            enter[own[live] + j] = unless[last[live]]

    back = np.empty((n, kinds), np.int16)
    _walk(enter, scores, start, length, penalty, back)
    path = np.empty(n, np.int64)
    for t in range(length.max() - 1, -1, -1):
        there = np.flatnonzero(t < length)
        words = start[there] + t
        path[words] = leave[there]
        leave[there] = back[words, leave[there]]
    return path


_LABELS = "struct<lang_pred:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>"


def _labelled(model: LanguageLabels, penalty: float):
    kinds = len(model.languages)
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches):
        for batch, texts in slices(batches):
            data, start, end, first, script = _lettered(texts)
            rows, best, share = batch.num_rows, np.full(batch.num_rows, kinds), np.zeros(batch.num_rows)
            bounds, parts = np.zeros(rows + 1, np.int32), [np.zeros(0, np.int64)] * 3
            if kinds and len(start):
                cells = _sequences(data)
                scores = np.empty((len(start), kinds))
                for k in range(kinds):
                    total = np.concatenate([[0.0], np.cumsum(model.scores[k][cells], dtype=np.float64)])
                    # The space after a word ends its last sequence.
                    scores[:, k] = total[np.minimum(end + 1, len(data))] - total[start]
                usable = model.scripts[script]
                scores[~usable & usable.any(axis=1, keepdims=True)] -= 1e6
                path = best_path(scores, first, penalty)
                owner = np.repeat(np.arange(rows), np.diff(first))
                letters = np.bincount(owner * kinds + path, end - start, rows * kinds).reshape(rows, kinds)
                some = letters.sum(axis=1) > 0
                best[some] = letters[some].argmax(axis=1)
                share[some] = letters[some].max(axis=1) / letters[some].sum(axis=1)
                new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
                final = np.append(new[1:], len(path)) - 1
                base = (texts.at[:-1] + np.arange(rows))[owner[new]]
                parts = [start[new] - base, end[final] - base, path[new]]
                bounds = np.searchsorted(owner[new], np.arange(rows + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays(
                [pa.array(parts[0].astype(np.int64)), pa.array(parts[1].astype(np.int64)), pa.array(names[parts[2]], pa.string())], ["start", "end", "lang"]
            )
            yield pa.record_batch(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                ["row", "lang_pred", "score", "spans"],
            )

    return run


def label_languages(docs: DataFrame, model: LanguageLabels, text: str = "text", penalty: float = 12.0) -> DataFrame:
    """Add each text's main language, its share of the letters, and the spans of each language.

    Adds ``lang_pred`` (``und`` for a null text or one without letters),
    ``score`` (0 to 1) and ``spans`` (start and end in UTF-8 bytes, lang) to the
    columns of ``docs``; columns that already have these names are replaced.
    """
    new = ["lang_pred", "score", "spans"]
    held = [c for c in docs.columns if c not in new]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in held]).alias("row"), F.col(text).cast("string").alias("text"))
    schema = rows.select("row", F.lit(None).cast(_LABELS).alias("labels")).select("row", "labels.*").schema
    return rows.mapInArrow(_labelled(model, penalty), schema).select("row.*", *new)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, learning from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_language_labels(docs.where(~held_out))
    found = label_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
