"""Find license texts by templates with optional and replaceable parts.

A template becomes an automaton over words.  ``[...]`` may be left out and
``{n}`` stands for up to n words of any kind; all other words must be there, in
order.  A text is labelled only where an automaton reaches its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.words import ALPHANUMERIC, Words, slices, texts_of, words_of

#: Phrases that hint at a license, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common license notices by label.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0 [the license]"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "[released] under the [{1} clause] bsd license",
    ],
    "cc-by-4.0": ["licensed under [a] [the] [creative commons attribution] cc by 4 0", "licensed under [a] [the] creative commons attribution 4 0 international [license]"],
    "cc-by-nc-4.0": ["licensed under [a] [the] cc by nc 4 0", "licensed under [a] [the] creative commons attribution noncommercial 4 0 international [license]"],
    "cc-by-sa-4.0": ["licensed under [a] [the] cc by sa 4 0", "licensed under [a] [the] creative commons attribution sharealike 4 0 international [license]"],
    "copyright": ["copyright [c] {1} [{8}] all rights reserved"],
    "gpl-2.0": ["licensed under the [terms of the] gnu general public license version 2 [0]"],
    "gpl-3.0": ["licensed under the [terms of the] gnu general public license version 3 [0]"],
    "mit": [
        "released under the [terms of the] mit license",
        "licensed under the [terms of the] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files [the software]"
        " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    ],
}


class Automaton:
    """States with moves by a word, by any word, or without one; the last state accepts."""

    def __init__(self, template: str):
        self.words: list[tuple[int, str | None, int]] = []
        self.skips: list[tuple[int, int]] = []
        now, opened = 0, []
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(now)
            elif part == "]":
                self.skips.append((opened.pop(), now))
            elif part[0] == "{":
                begin = now
                for _ in range(int(part[1:-1])):
                    self.words.append((now, None, now + 1))
                    now += 1
                self.skips += [(k, now) for k in range(begin, now)]
            else:
                self.words.append((now, part, now + 1))
                now += 1
        self.end = now
        self.moves: dict[int, dict[int | None, set[int]]] = {}
        hashes = _hashes([w for _, w, _ in self.words if w])
        for a, word, b in self.words:
            self.moves.setdefault(a, {}).setdefault(hashes[word] if word else None, set()).update(self._free({b}))
        self.start = self._free({0})

    def _free(self, states: set[int]) -> set[int]:
        """All states that can be reached without a word."""
        while more := {b for a, b in self.skips if a in states} - states:
            states = states | more
        return states

    def step(self, states: set[int], word: int) -> set[int]:
        out: set[int] = set()
        for state in states:
            moves = self.moves.get(state, {})
            out |= moves.get(word, set()) | moves.get(None, set())
        return out

    def first_words(self) -> set[int]:
        words = {w for s in self.start for w in self.moves.get(s, {})}
        if None in words:
            raise ValueError("a template must begin with a word of its own")
        return words

    def accepts(self, words: list[int]) -> bool:
        """True when a beginning of ``words`` is the whole template."""
        states = self.start
        for word in words:
            states = self.step(states, word)
            if not states or self.end in states:
                break
        return self.end in states


def _hashes(words: list[str]) -> dict[str, int]:
    return {w: int(words_of(texts_of(pa.array([w])), ALPHANUMERIC).hash[0]) for w in words}


def _places(words: Words, phrase: str) -> np.ndarray:
    """Word numbers, over all texts, where a phrase stands within one text."""
    own = [np.uint64(h) for h in (_hashes(phrase.split())[w] for w in phrase.split())]
    at = np.flatnonzero(words.hash[: max(0, len(words.hash) - len(own) + 1)] == own[0])
    for k, h in enumerate(own):
        at = at[words.hash[at + k] == h]
    text = np.searchsorted(words.first, at, side="right")
    return at[at + len(own) <= words.first[np.minimum(text, len(words.first) - 1)]]


_FOUND = "id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _scanned(phrases: dict[str, str], templates: dict[str, list[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, Automaton(t)) for label, own in templates.items() for t in own]
        starts: dict[int, list[tuple[str, Automaton]]] = {}
        for label, automaton in automata:
            for word in automaton.first_words():
                starts.setdefault(word, []).append((label, automaton))
        first_words = np.array(sorted(starts), np.uint64)
        for batch, texts in slices(batches):
            words, rows = words_of(texts, ALPHANUMERIC), batch.num_rows
            count, low, high = np.zeros(rows, np.int64), np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1)
            base: list[set[str]] = [set() for _ in range(rows)]
            more: list[set[str]] = [set() for _ in range(rows)]
            for phrase, label in phrases.items():
                at = _places(words, phrase)
                text = np.searchsorted(words.first, at, side="right") - 1
                np.add.at(count, text, 1)
                np.minimum.at(low, text, at - words.first[text])
                np.maximum.at(high, text, at - words.first[text])
                for i in np.unique(text):
                    base[i].add(label)
            at = np.flatnonzero(np.isin(words.hash, first_words))
            for place, text in zip(at, np.searchsorted(words.first, at, side="right") - 1):
                for label, automaton in starts[int(words.hash[place])]:
                    if label not in more[text] and automaton.accepts(map(int, words.hash[place : words.first[text + 1]])):
                        more[text].add(label)
            none = count == 0
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(np.diff(words.first)),
                    pa.array(count),
                    pa.array(low, mask=none),
                    pa.array(high.astype(np.int64), mask=none),
                    pa.array([",".join(sorted(x)) for x in base], pa.string()),
                    pa.array([",".join(sorted(x | y)) for x, y in zip(base, more)], pa.string()),
                    pa.array([1.0 if y else 0.5 if x else 0.0 for x, y in zip(base, more)], pa.float64()),
                ],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return run


def license_labels(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, list[str]] = TEMPLATES,
) -> DataFrame:
    """Label the licenses that each text names.

    Words are letters, digits and characters outside ASCII, A-Z lower-cased; a
    null or empty text has none.  Returns key, n_words, n_base (places of the
    phrases), first_word and last_word (the smallest and largest of these,
    null without any), base_labels, labels (with those of accepted templates)
    and score: 1 with an accepted template, 0.5 with phrases only, else 0.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_scanned(phrases, templates), _FOUND).withColumnRenamed("id", key)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the licenses named in all documents."""
    return license_labels(spark.read.parquet(f"{tables_dir}/documents.parquet"))
