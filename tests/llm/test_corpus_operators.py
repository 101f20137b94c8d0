"""Each operator against a plain version of its rule, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from revsense.llm.benchmark_leaks import SEEDS, benchmark_leaks, without_leaks
from revsense.llm.exact_copies import build_directory, exact_copies
from revsense.llm.language_model import fit_language_model, score_texts
from revsense.llm.language_spans import best_path, fit_language_labels, label_languages
from revsense.llm.license_texts import license_labels
from revsense.llm.near_copies import near_copies
from revsense.llm.repeated_lines import without_repeated_lines
from revsense.llm.repeated_text import without_repeated_text
from revsense.llm.source_mix import mix_sources
from revsense.llm.surrogates import find_entities, replace_personal_data

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, id string"
WORDS = "the of and river stone light über straße mañana house winter green carries seldom under paper Éclair".split()


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, a long one, nulls, empty and blank ones."""
    rng = random.Random(3)
    base = [_prose(rng, rng.choice([3, 20, 80, 200])) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.01 else "other" for w in b.split()) for b in base for _ in range(2)]
    shared = _prose(rng, 30)
    texts = [*base, *base[:10], *near, *(f"{_prose(rng, 40)}\n{shared} {_prose(rng, 9)}" for _ in range(8))]
    texts += [None, None, "", "", "  \n ", "one", "ONE", "The The The " * 50, _prose(rng, 5000)]
    return [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", 1.5, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The id and score columns clash with names that the operators use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_copies(rows, docs, empty):
    groups: dict[str, list[int]] = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies(docs).collect()} == want
    assert exact_copies(empty).count() == 0


def test_directory_splits_full_buckets_only():
    bucket, pages = build_directory(np.array([1, 1, 1, 1, 9, 1, 1, 1.0]), 4)
    assert bucket[0] == bucket[3] and bucket[4] != bucket[5]
    assert pages[bucket[4]] == 3 and pages[bucket[0]] == 1


def test_near_copies(rows, docs, empty):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := _words(t)) else set() for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_copies(empty).count() == 0


def _without_repeated_text(texts) -> dict[int, tuple]:
    seen: set[bytes] = set()
    want = {}
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return want


def test_repeated_text(rows, docs, empty):
    got = without_repeated_text(docs, shard_mb=1).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == _without_repeated_text((r[0], r[1]) for r in rows)
    assert without_repeated_text(empty).count() == 0


def test_repeated_text_around_a_frequent_phrase(spark):
    # Many surroundings of one phrase; every third text shares more of them with others.
    rng = random.Random(8)
    phrase = "this phrase of more than sixty bytes stands in very many of the texts"
    sides = [(_prose(rng, 6), _prose(rng, 6)) for _ in range(4)]
    texts = []
    for i in range(150):
        left, right = rng.choice(sides) if i % 3 == 0 else (rng.choice(sides)[0][-rng.randrange(1, 40) :], str(i))
        texts.append((i, f"{_prose(rng, rng.randrange(9))} {left} {phrase} {right} {_prose(rng, 9)}"))
    got = without_repeated_text(spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4), shard_mb=1).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == _without_repeated_text(texts)


def test_repeated_lines(spark, empty):
    texts = ["a\nb\nc\nd", "x\n b \nc\nd\ny", "b\nc", "b\nc", None, "", "b\nc\nz"]
    got = without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: "a\nb\nc\nd", 1: "x\ny", 2: "b\nc", 3: "", 4: None, 5: "", 6: "b\nc\nz"}
    assert without_repeated_lines(empty).count() == 0


def test_language_model(rows, docs, empty):
    model = fit_language_model(docs.where("doc_id % 2 = 0"))
    count = Counter(w for i, t, *_ in rows if i % 2 == 0 for w in [*_words(t), None])
    assert (model.tokens, model.vocabulary) == (sum(count.values()), len(count))
    got = {r.doc_id: r for r in score_texts(docs, model).collect()}
    for i, t, *_ in rows:
        own = [*_words(t), None]
        base = sum(np.log10((count[w] + 1) / (model.tokens + len(count) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert got[i].base_score == pytest.approx(base)
    held_out = [r for i, r in got.items() if i % 2]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs, fit_language_model(empty)).count() == len(rows)


def test_next_word_chances_sum_to_one(spark):
    model = fit_language_model(spark.createDataFrame([("a b a c a b d",), ("b a",), ("c c b",)], "text string"))
    # Texts that differ in their second word only; the unknown word stands for all that were not seen.
    ends = ["a", *(f"a {w}" for w in ("a", "b", "c", "d", "unseen"))]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(enumerate(ends)), "doc_id bigint, text string"), model).collect()}
    after = {w: s for w, s in zip(ends, (got[i] for i in range(len(ends))))}
    closing = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(0, "a"), (1, "")], "doc_id bigint, text string"), model).collect()}
    assert all(np.isfinite(list(after.values()))) and after["a b"] > after["a unseen"] and closing[0] < 0


def test_best_language_path():
    rng = np.random.default_rng(0)
    first = np.array([0, 0, 5, 205, 205, 270])
    scores = rng.normal(size=(270, 3)) * 3
    path = best_path(scores, first, 4.0)
    for a, b in zip(first, first[1:]):
        if a < b:
            best = scores[a].copy()
            for step in scores[a + 1 : b]:
                best = np.maximum(best, best.max() - 4) + step
            own = path[a:b]
            assert scores[np.arange(a, b), own].sum() - 4 * (own[1:] != own[:-1]).sum() == pytest.approx(best.max())


def test_languages_of_mixed_text(spark, docs, empty):
    english = "the house is under the green hill and the river runs past it all winter "
    german = "das haus steht unter dem grünen hügel und der fluss fließt im winter vorbei "
    russian = "дом стоит под зелёным холмом и река течёт мимо него всю зиму "
    learn = spark.createDataFrame([(t * 3, n) for t, n in ((english, "en"), (german, "de"), (russian, "ru")) for _ in range(3)], "text string, lang string")
    model = fit_language_labels(learn)
    texts = [english, german + english * 2, "зима", None, "", "123 — !", german]
    got = {r.doc_id: r for r in label_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "en", "ru", "und", "und", "und", "de"]
    spans = got[1].spans
    assert [s.lang for s in spans] == ["de", "en"] and abs(spans[0].end - len(german.encode())) < 12
    assert label_languages(docs, fit_language_labels(empty)).where("lang_pred != 'und'").count() == 0


def test_seeds_meet_every_passage_with_allowed_changes():
    for n in range(8, 16):
        for changed in itertools.combinations(range(n), n - -(-n * 8 // 10)):
            assert any(not set(changed) & {i + k for k in s} for s in SEEDS for i in range(n - s[-1]))


def test_benchmark_leaks(spark, docs, empty):
    rng = random.Random(5)
    item = _prose(rng, 20).split()
    changed = [w if k % 6 else "changed" for k, w in enumerate(item)]
    texts = [" ".join(["before", *item, "after"]), f"{' '.join(changed).upper()} end", " ".join(item[:7] + ["no"] * 20), None, ""]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "too short")], "item_id bigint, text string")
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = benchmark_leaks(made, bench, block_items=1)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (1, 1)}
    assert {r.doc_id for r in without_leaks(made, found).collect()} == {2, 3, 4}
    assert benchmark_leaks(empty, bench).count() == 0 and benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_license_labels(spark, empty):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the terms of the MIT License. All rights reserved.",
        "Copyright (c) 2020 Some Body, all rights reserved",
        "Released under the other MIT license; CC BY CC BY",
        None,
    ]
    got = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels, r.score) for r in got} == {
        0: (0, None, None, "", "apache-2.0", 1.0),
        1: (1, 8, 8, "reserved", "mit,reserved", 1.0),
        2: (1, 5, 5, "reserved", "copyright,reserved", 1.0),
        3: (2, 6, 8, "cc-by", "cc-by", 0.5),
        4: (0, None, None, "", "", 0.0),
    }
    assert license_labels(empty).count() == 0


def test_surrogates(spark, empty):
    # All names, numbers and addresses are made up for the test.
    texts = [
        "Mr. John Smith, j.smith@mail.example.com, +1 (310) 555-0142; later John Smith again",
        "J.Smith@mail.example.com and +1 310 555 0142, card 4111 1111 1111 1111, 10.20.30.40",
        "nothing here, version 2.0 of 12 parts",
        None,
        "",
    ]
    got = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "k").collect()}
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    first, second = ({e.kind: e.surrogate for e in got[i].entities} for i in (0, 1))
    assert first["email"].lower() == second["email"].lower()
    assert re.sub(r"\D", "", first["phone"]) == re.sub(r"\D", "", second["phone"])
    assert got[0].text.count(first["name"]) == 2 and "Smith" not in got[0].text
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", second["card"])
    assert not {e[3] for t in texts[:2] for e in find_entities(t)} & {*first.values(), *second.values()}
    assert replace_personal_data(empty, "k").count() == 0


def test_source_mix(rows, docs, empty):
    got = mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == [(i, len(_words(t))) for i, t, *_ in rows]
    source = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    assert all(abs(taken[s] - t) <= 0.02 * t for s, t in target.items())
    assert {(r.doc_id, r.taken) for r in mix_sources(docs).collect()} == {(r.doc_id, r.taken) for r in got}
    assert mix_sources(empty).count() == 0
