"""Remove text that an earlier place already has, to the byte.

All suffixes are ordered by their first ``depth`` bytes only, most significant
part first, and equal ones are the repeats.  The passes get finer as fewer
suffixes are left:

1. In each window of ``depth`` bytes the part with the smallest hash is picked,
   so equal windows pick the same part.  Picked parts are grouped by their hash,
   then by the hash of all windows around them.  Where both are equal, all these
   windows repeat.
2. Only where a part repeats in different surroundings are its windows grouped
   one by one.
3. A part with very many surroundings is never brought to one task: its windows
   are spread by their own hashes.

Each task first settles the repeats among its own places and sends on only the
earliest of equal ones, so text that fills much of the corpus stays a small group.

What the passes find lies in the shared folder, in arrays by document, and each
scan of the documents looks up its own; the texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.packed import joined, pack, rows_by_shard, to_owners
from revsense.llm.shared_files import map_array, store_array
from revsense.llm.words import Texts, mix, powers, slices, stream
from revsense.session import fresh_path

_U = np.uint64
_BYTE = stream(20, 256)
#: Picked places, or windows, that a task gathers before it sends them on.
_PLACES = 400_000
#: A part with more surroundings than this, among the places gathered or in all, has its windows spread.
_OFTEN, _OFTEN_IN_ALL = 16, 4096
#: What a document is told of a picked part: it repeats with all around it, or its windows must be compared.
_REPEATS, _COMPARE, _COMPARE_SPREAD = 0, 1, 2
_PICKED = ("part", "whole", "doc", "place", "known_doc", "known_place", "known_other")
_AROUND = ("part", "around", "sides", "doc", "place", "window", "window_doc", "window_start", "known_doc", "known_start", "known_end")


def _shard(values: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each value; hashed anew, because picked parts have small hashes."""
    return ((mix(values) >> _U(32)) * _U(shards)) >> _U(32)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any run of bytes follows, and what it is multiplied by."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    return total, down


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _picked(texts: Texts, depth: int, part: int) -> tuple[np.ndarray, ...]:
    """Text, place in all bytes, hash of the part, and hash of its surroundings, for every picked part."""
    data, at = texts
    none = np.zeros(0, np.int64)
    if len(data) < depth:
        return none, none, none.astype(_U), none.astype(_U)
    total, down = _sums(data)
    parts = mix((total[part:] - total[:-part]) * down[: len(total) - part])
    span = depth - part + 1
    least = _sliding(parts, span, np.minimum)
    end = np.repeat(at[1:], np.diff(at))
    least[np.arange(len(least)) + depth > end[: len(least)]] = 0
    around = np.concatenate([np.zeros(span - 1, _U), least, np.zeros(span - 1, _U)])
    place = np.flatnonzero((parts == _sliding(around, span, np.maximum)) & (parts > 0))
    text = np.searchsorted(at, place, side="right") - 1
    low, high = np.maximum(place - (depth - part), at[text]), np.minimum(place + depth, at[text + 1])
    whole = mix((total[high] - total[low]) * down[low] + mix((place - low).astype(_U) << _U(32) | (high - place).astype(_U)))
    return text, place, parts[place], whole


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Marks where sorted rows differ from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _send_picked(depth: int, part: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush():
            hashes, whole, doc, place = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((place, doc, whole, hashes))
            hashes, whole, doc, place = hashes[order], whole[order], doc[order], place[order]
            new = _starts(hashes)
            first = _starts(hashes, whole)
            group = np.cumsum(new) - 1
            often = (np.bincount(group, first) > _OFTEN)[group]
            begin = np.flatnonzero(first)[np.cumsum(first) - 1]
            repeats = (doc != doc[begin]) | (place != place[begin])
            known = repeats | first & often
            other = np.where(repeats, _REPEATS, _COMPARE_SPREAD).astype(np.int32)
            yield pack(_shard(doc[known], shards), {"known_doc": doc[known], "known_place": place[known], "known_other": other[known]}, _PICKED)
            # Of a part with many surroundings, one place without a number tells the others' task.
            sent = first & ~often | new
            place = np.where(often, -1, place).astype(np.int32)
            yield pack(_shard(hashes[sent], shards), {"part": hashes[sent], "whole": whole[sent], "doc": doc[sent], "place": place[sent]}, _PICKED)

        for batch, texts in slices(batches):
            text, place, hashes, whole = _picked(texts, depth, part)
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            held.append((hashes, whole, ids[text], (place - texts.at[text]).astype(np.int32)))
            if sum(len(h[0]) for h in held) >= _PLACES:
                yield from flush()
                held = []
        if held:
            yield from flush()

    return run


def _group_picked(shards: int):
    """Tell the documents which picked parts lie in surroundings that repeat, and which repeat in others."""

    def run(batches):
        for _, rows in rows_by_shard(batches):
            part, whole = joined(rows, "part", _U), joined(rows, "whole", _U)
            doc, place = joined(rows, "doc", np.int64), joined(rows, "place", np.int32)
            group = np.unique(part, return_inverse=True)[1]
            spread = (np.bincount(group, place < 0) > 0)[group]
            real = place >= 0
            part, whole, doc, place, spread = part[real], whole[real], doc[real], place[real], spread[real]
            order = np.lexsort((place, doc, whole, part))
            part, whole, doc, place, spread = part[order], whole[order], doc[order], place[order], spread[order]
            first = _starts(part, whole)
            begin = np.flatnonzero(first)[np.cumsum(first) - 1]
            repeats = (doc != doc[begin]) | (place != place[begin])
            group = np.cumsum(_starts(part)) - 1
            surroundings = np.bincount(group, first)[group]
            spread |= surroundings > _OFTEN_IN_ALL
            told = repeats | first & (spread | (surroundings > 1))
            other = np.where(repeats, _REPEATS, np.where(spread, _COMPARE_SPREAD, _COMPARE)).astype(np.int32)
            doc = np.concatenate([doc[told], joined(rows, "known_doc", np.int64)])
            place = np.concatenate([place[told], joined(rows, "known_place", np.int32)])
            other = np.concatenate([other[told], joined(rows, "known_other", np.int32)])
            yield pack(_shard(doc, shards), {"doc": doc, "place": place, "other": other})

    return run


def _write_by_document(path: str, names: tuple[str, str]):
    """Write what documents are told, in order of document."""

    def run(batches):
        for shard, rows in rows_by_shard(batches):
            doc = joined(rows, "doc", np.int64)
            order = np.argsort(doc, kind="stable")
            store_array(f"{path}/doc/{shard}", doc[order])
            for name in names:
                store_array(f"{path}/{name}/{shard}", joined(rows, name, np.int32)[order])
            yield pa.record_batch([pa.array([shard], pa.int64())], ["shard"])

    return run


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash of each row of bytes, one column after another to save memory."""
    out = np.zeros(len(rows), _U)
    for k, weight in enumerate(powers(rows.shape[1])[0]):
        out += _BYTE[rows[:, k]] * weight
    return out


class _Told:
    """Looks up what the documents of a slice were told."""

    def __init__(self, path: str, names: tuple[str, str], shards: int):
        self.path, self.names, self.shards, self.open = path, names, shards, {}

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.open:
            try:
                self.open[shard] = [map_array(f"{self.path}/doc/{shard}", np.int64), *(map_array(f"{self.path}/{n}/{shard}", np.int32) for n in self.names)]
            except FileNotFoundError:
                self.open[shard] = [np.zeros(0, np.int64), *[np.zeros(0, np.int32)] * 2]
        return self.open[shard]

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the text in the slice, and the two values, for each entry."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        owner = _shard(ids, self.shards)
        for shard in np.unique(owner):
            text = np.flatnonzero(owner == shard)
            doc, one, two = self._arrays(int(shard))
            low = np.searchsorted(doc, ids[text])
            many = np.searchsorted(doc, ids[text], side="right") - low
            at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            found.append((np.repeat(text, many), one[at].astype(np.int64), two[at].astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))


def _runs(doc: np.ndarray, start: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of the runs that windows starting at these places cover."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = _starts(doc)
    new[1:] |= start[1:] > start[:-1] + 1
    last = np.append(new[1:], True)[: len(new)]
    return doc[new], start[new].astype(np.int32), (start[last] + depth).astype(np.int32)


def _repeated_windows(window: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the earliest of equal windows, and of those that repeat them."""
    order = np.lexsort((start, doc, window))
    first = _starts(window[order])
    begin = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    return order[first], order[(doc[order] != doc[begin]) | (start[order] != start[begin])]


def _windows_around(texts: Texts, text: np.ndarray, place: np.ndarray, depth: int, part: int) -> tuple[np.ndarray, ...]:
    """Hash, text and start of every window that holds one of these parts."""
    size = np.diff(texts.at)[text]
    low, high = np.maximum(place - (depth - part), 0), np.minimum(place, size - depth) + 1
    some = low < high
    n = len(texts.data) + 1
    low, high = texts.at[text[some]] + low[some], texts.at[text[some]] + high[some]
    at = np.flatnonzero(np.cumsum(np.bincount(low, minlength=n) - np.bincount(high, minlength=n)) > 0)
    total, down = _sums(texts.data)
    own = np.searchsorted(texts.at, at, side="right") - 1
    return mix((total[at + depth] - total[at]) * down[at]), own, at - texts.at[own]


def _send_surroundings(told: _Told, depth: int, part: int, shards: int):
    before, size = depth - part, 2 * depth - part

    def run(batches):
        held: list[tuple[np.ndarray, ...]] = []

        def flush():
            window, doc, start = (np.concatenate(x) for x in zip(*held))
            first, again = _repeated_windows(window, doc, start)
            known = _runs(doc[again], start[again], depth)
            yield pack(_shard(known[0], shards), dict(zip(("known_doc", "known_start", "known_end"), known)), _AROUND)
            yield pack(_shard(window[first], shards), {"window": window[first], "window_doc": doc[first], "window_start": start[first]}, _AROUND)

        for batch, texts in slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            text, place, other = told.of(ids)
            spread = other == _COMPARE_SPREAD
            if spread.any():
                window, own, start = _windows_around(texts, text[spread], place[spread], depth, part)
                held.append((window, ids[own], start.astype(np.int32)))
                if sum(len(h[0]) for h in held) >= _PLACES:
                    yield from flush()
                    held = []
            text, place = text[other == _COMPARE], place[other == _COMPARE]
            at = texts.at[text] + place
            inside = at + part <= texts.at[text + 1]
            text, place, at = text[inside], place[inside], at[inside]
            if not len(at):
                continue
            around = texts.data[np.clip(at[:, None] + np.arange(-before, depth), 0, len(texts.data) - 1)]
            hashes = mix(_hash_rows(around[:, before : before + part]))
            sides = np.stack([np.minimum(place, before), np.minimum(texts.at[text + 1] - at, depth)], axis=1).astype(np.int32)
            columns = {"part": hashes, "around": around.reshape(-1, size), "sides": sides, "doc": ids[text], "place": place.astype(np.int32)}
            yield pack(_shard(hashes, shards), columns, _AROUND)
        if held:
            yield from flush()

    return run


def _group_windows(depth: int, part: int, shards: int):
    """Group the windows around each part one by one, and tell the documents which bytes repeat."""
    before, size = depth - part, 2 * depth - part

    def run(batches):
        for _, rows in rows_by_shard(batches):
            doc, place = joined(rows, "doc", np.int64), joined(rows, "place", np.int32)
            order = np.lexsort((place, doc))
            doc, place = doc[order], place[order].astype(np.int64)
            parts, sides = joined(rows, "part", _U)[order], joined(rows, "sides", np.int32).reshape(-1, 2)[order]
            around = joined(rows, "around", np.uint8).reshape(-1, size)[order]
            up, down = powers(size)
            # The hash of the first window; each next one drops a byte and takes one.
            now = _hash_rows(around[:, :depth])
            repeats = np.zeros((len(doc), before + 3), bool)
            for k in range(before + 1):
                own = np.flatnonzero((k >= before - sides[:, 0]) & (k + depth <= before + sides[:, 1]))
                _, first, group = np.unique(mix(now[own] * down[k] + parts[own]), return_index=True, return_inverse=True)
                begin = own[first[group]]
                repeats[own, k + 1] = (doc[own] != doc[begin]) | (place[own] != place[begin])
                if k < before:
                    now = now - _BYTE[around[:, k]] * up[k] + _BYTE[around[:, k + depth]] * up[k + depth]
            row, low = np.nonzero(repeats[:, 1:] & ~repeats[:, :-1])
            _, high = np.nonzero(repeats[:, :-1] & ~repeats[:, 1:])
            found = [(doc[row], place[row] - before + low, place[row] - before + high - 1 + depth)]

            window, doc, start = joined(rows, "window", _U), joined(rows, "window_doc", np.int64), joined(rows, "window_start", np.int32)
            _, again = _repeated_windows(window, doc, start)
            found.append(_runs(doc[again], start[again], depth))
            found.append((joined(rows, "known_doc", np.int64), joined(rows, "known_start", np.int32), joined(rows, "known_end", np.int32)))
            doc, start, end = (np.concatenate(x) for x in zip(*found))
            yield pack(_shard(doc, shards), {"doc": doc, "start": start.astype(np.int32), "end": end.astype(np.int32)})

    return run


_REMOVED = "id bigint, text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _without(whole: _Told, some: _Told, depth: int, part: int, texts_too: bool):
    def run(batches):
        for batch, texts in slices(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            text, place, other = whole.of(ids)
            text, place = text[other == _REPEATS], place[other == _REPEATS]
            more, start, end = some.of(ids)
            text = np.concatenate([text, more])
            low, high = texts.at[text], texts.at[text + 1]
            start = np.clip(low + np.concatenate([place - (depth - part), start]), low, high)
            end = np.clip(low + np.concatenate([place + depth, end]), low, high)
            n = len(texts.data)
            cover = np.cumsum(np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0
            begins = cover.copy()
            begins[1:] &= ~cover[:-1]
            edge = texts.at[:-1][texts.at[:-1] < texts.at[1:]]
            begins[edge] = cover[edge]
            gone, runs = (np.concatenate([[0], np.cumsum(x)])[texts.at] for x in (cover, begins))
            kept = texts.data[~cover].tobytes()
            at = texts.at - gone
            left = [kept[a:b] for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([x.decode("utf-8", "ignore") for x in left] if texts_too else [None] * len(left), pa.string()),
                    *(pa.array(np.diff(x)) for x in (texts.at, gone, runs)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
                ],
                ["id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return run


def without_repeated_text(
    docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 100, part: int = 36, shard_mb: int = 12, texts: bool = True
) -> DataFrame:
    """Remove each byte covered by a ``depth``-byte string that also starts earlier.

    Earlier means in a document with a smaller key or further up in the same
    one; matches never cross documents and are judged on the input.  Returns one
    row per input row: key, text (what is left; a character that is cut is
    dropped; null if ``texts`` is false), n_bytes, n_removed, n_spans (runs
    removed) and kept_sha256 of the bytes left.  A null text counts as empty.
    Rows that repeat a key are no repeats of each other.  ``part`` is the length
    of the pieces that are compared first, ``shard_mb`` about how much text one
    shard's pieces come from.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / (shard_mb << 20)))
    path = fresh_path(spark, "repeated-text")
    whole, some = ("place", "other"), ("start", "end")
    binary = lambda *names: ", ".join(["shard bigint", *(f"{n} binary" for n in names)])

    picked = docs.mapInArrow(_send_picked(depth, part, shards), binary(*_PICKED))
    groups = to_owners(picked, shards).mapInArrow(_group_picked(shards), binary("doc", *whole))
    to_owners(groups, shards).mapInArrow(_write_by_document(f"{path}/whole", whole), "shard bigint").count()
    told = _Told(f"{path}/whole", whole, shards)

    around = docs.mapInArrow(_send_surroundings(told, depth, part, shards), binary(*_AROUND))
    windows = to_owners(around, shards).mapInArrow(_group_windows(depth, part, shards), binary("doc", *some))
    to_owners(windows, shards).mapInArrow(_write_by_document(f"{path}/some", some), "shard bigint").count()

    left = docs.mapInArrow(_without(told, _Told(f"{path}/some", some, shards), depth, part, texts), _REMOVED)
    return left.withColumnsRenamed({"id": key, "text": text})


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that stand earlier."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_text(docs, texts=False).drop("text")
