"""The corpus pipeline, stage by stage, on small made-up documents with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, copy string"
LETTERS = "abcdefghijklmnoprstuvw"


def _prose(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [_prose(rng, 60) for _ in range(30)]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    """Thirty clean documents, then copies, a near copy, a leak, repeated ids and texts without letters."""
    near = texts[1].split()
    near[-1] = "changed"
    rows = list(enumerate(texts))
    rows += [(100, texts[0]), (101, " ".join(near)), (102, f"start {texts[29]} end"), (103, None), (104, ""), (105, "12 — 3")]
    rows += [(5, texts[5]), (6, "another text under a number that is taken")]
    folder = str(tmp_path_factory.mktemp("tables"))
    made = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), "x") for i, t in rows]
    spark.createDataFrame(made, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, " ".join(texts[29].split()[10:40])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _keys(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_each_stage_takes_its_own_rows_only(spark, tables, tmp_path):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / name))
        before, docs = _keys(docs), spark.read.parquet(str(tmp_path / name))
        kept[name] = before - _keys(docs)
    assert kept == {
        "language": Counter([103, 104, 105]),
        "exact_copies": Counter([0, 5]),
        # The leak and the document around it are near copies; the smaller id stays, and is then found to leak.
        "near_copies": Counter([101, 102]),
        "benchmark_leaks": Counter([29]),
    }


def test_the_mix_repeats_whole_documents(spark, tables, texts):
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns[0] == "doc_id" and set(mix.columns) == {c.split()[0] for c in SCHEMA.split(", ")}
    rows = mix.collect()
    assert len({(r.doc_id, r.text, r.copy) for r in rows}) == len(rows)
    assert all(r.copy in (1, 2) for r in rows) and {r.text for r in rows} <= {*texts, "another text under a number that is taken"}
    words = sum(len(t.split()) for t in texts[:29])
    assert sum(len(r.text.split()) for r in rows) == pytest.approx(1.5 * words, rel=0.1)


def test_empty_tables_pass_through(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
