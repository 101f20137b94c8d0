"""Corpora that ordinary rules trip over: repeated rows only, many short names, lines that differ inside."""

import math
import os
import random
import time
import tracemalloc

import numpy as np
import pytest

from revsense.llm.benchmark_leaks import benchmark_leaks
from revsense.llm.language_model import fit_language_model, score_texts
from revsense.llm.language_spans import best_path
from revsense.llm.repeated_lines import without_repeated_lines
from revsense.llm.shared_files import map_array, store_array
from revsense.llm.surrogates import find_entities, replace_personal_data


def test_scores_stay_finite_without_rare_words(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    model = fit_language_model(docs)
    asked = spark.createDataFrame([(1, "a b c d"), (2, "d a x"), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_texts(asked, model).collect()}
    assert all(math.isfinite(s) and s < 0 for s in scores.values()) and scores[1] > scores[2]


def test_lines_that_differ_inside_are_kept(spark):
    docs = spark.createDataFrame([(1, "k v\na\tb\nend"), (2, "k\tv\na b\nend"), (3, " k v\r\na\tb\t\nend")], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in without_repeated_lines(docs).collect()}
    assert removed == {1: 0, 2: 0, 3: 3}


def test_thousands_of_short_names_get_distinct_surrogates(spark):
    # Names and addresses made up for the test; each has the shortest form of its kind.
    pick = random.Random(5)
    names = sorted({"".join(pick.choices("abcdefghij", k=5)).capitalize() for _ in range(6000)})
    rows = [(i, f"Mr. {name} met at {i % 9 + 1}.{i // 9 % 9 + 1}.{i // 81 % 9 + 1}.{i // 729 % 9 + 1}.") for i, name in enumerate(names)]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "made up for the test").collect()
    new = [e.surrogate for r in found for e in r.entities if e.kind == "name"]
    assert len(set(new)) == len(new) == len(names) and not set(new) & set(names)


def test_many_mentions_take_linear_time():
    start = time.process_time()
    assert len(find_entities("Mr. Smith spoke. " * 100_000)) == 100_000
    assert time.process_time() - start < 20


def test_people_without_titles_and_lone_surnames(spark):
    # All names are made up for the test.
    texts = ["Smithers, or Mr. John Smith, spoke. Smith left. John too.", "Mary Jones met Иван Петров; Jones won, Петров lost", "The Mary Celeste", "Smith"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(made, "made up for the test").collect()}
    given, surname = got[0].entities[0].surrogate.split(" ")
    assert got[0].text == f"Smithers, or Mr. {given} {surname}, spoke. {surname} left. {given} too."
    woman, man = (e.surrogate for e in got[1].entities[:2])
    assert got[1].text == f"{woman} met {man}; {woman.split()[1]} won, {man.split()[1]} lost"
    assert not set("Mary Jones Иван Петров".split()) & set(got[1].text.split()) and got[3].text == "Smith"
    with pytest.raises(ValueError):
        replace_personal_data(made, "")


def test_language_paths_need_memory_for_words_times_labels():
    first = np.arange(0, 20_001, 10)
    scores = np.random.default_rng(4).normal(size=(20_000, 80))
    tracemalloc.start()
    best_path(scores, first, 4.0)
    assert tracemalloc.get_traced_memory()[1] < 3 * scores.nbytes
    tracemalloc.stop()


def test_short_benchmark_items_match_word_for_word(spark):
    bench = spark.createDataFrame([(1, "one two three four five six"), (2, "Yes, indeed"), (3, "no"), (4, "?")], "item_id long, text string")
    texts = ["so one two, three four five six!", "one two three four five seven", "yes indeed", "yes indeed it is", "No.", "no no", "?", "one two three four five"]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 1), (2, 2), (4, 3)}


def test_mapped_arrays_hold_no_open_files(tmp_path):
    store_array(str(tmp_path / "a"), np.arange(5))
    before = len(os.listdir("/proc/self/fd"))
    held = [map_array(str(tmp_path / "a"), np.int64) for _ in range(50)]
    assert len(os.listdir("/proc/self/fd")) == before and all((h == np.arange(5)).all() for h in held)
