"""Reading and training from files: blocks of one CSV file, content keys, nothing left cached."""

import csv
import json
import random
from collections import Counter

import pytest

from revsense.config import MODEL_NAMES, TrainConfig
from revsense.plans import vocabulary
from revsense.plans.review_files import read_review_files, train_from_files, with_content_keys
from revsense.sources.bundle import load_bundle
from revsense.sources.csv_files import read_csv

SCHEMA = "label string, title string, review string"


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def made_up_rows(n, seed=1):
    """Rows made up for the test, with quotes, commas, line breaks, white space and repeats."""
    pick = random.Random(seed)
    parts = ["good", "bad", '"', ",", "\n", "\r\n", " ", "naïve", "\n\n", "a\\b", "x" * 40]
    text = lambda: "".join(pick.choices(parts, k=pick.randrange(0, 14)))
    rows = [(pick.choice("12"), text(), text()) for _ in range(n)]
    return rows + rows[: n // 4] + [("1", "long", "line\n" * 400), ("2", "", '"\n"')]


def write_csv(path, rows, header=None):
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
        writer.writerows([header, *rows] if header else rows)


def test_one_file_is_read_in_blocks(spark, small_blocks, tmp_path):
    rows = made_up_rows(300)
    write_csv(tmp_path / "a.csv", rows)
    write_csv(tmp_path / "b.csv", rows[:7])
    found = read_csv(spark, str(tmp_path), SCHEMA, glob="*.csv")
    assert found.rdd.getNumPartitions() > 8
    assert Counter(map(tuple, found.collect())) == Counter(rows + rows[:7])


def test_header_byte_order_mark_and_missing_fields(spark, small_blocks, tmp_path):
    write_csv(tmp_path / "a.csv", [("1", "t", "r")], header=("label", "title\nof review", "review"))
    assert [tuple(r) for r in read_csv(spark, str(tmp_path), SCHEMA, header=True).collect()] == [("1", "t", "r")]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "a.csv").write_bytes(b'\xef\xbb\xbf"1",,"x"\r\n2,"",y\r\n\r\n3,"open\n')
    rows = read_csv(spark, str(tmp_path / "b"), SCHEMA).collect()
    assert [tuple(r) for r in rows[:2]] == [("1", None, "x"), ("2", "", "y")] and len(rows) == 3 and rows[2].label == "3"


def test_content_keys_do_not_depend_on_files(spark, tmp_path):
    rows = made_up_rows(60)
    for folder, cut in (("a", 20), ("b", 55)):
        (tmp_path / folder).mkdir()
        write_csv(tmp_path / folder / "x.csv", rows[:cut])
        lines = [json.dumps(dict(zip(("label", "title", "review"), r))) for r in rows[cut:]]
        (tmp_path / folder / "y.jsonl").write_text("\n".join(lines))
    a, b = (with_content_keys(read_review_files(spark, str(tmp_path / f))).collect() for f in "ab")
    assert Counter(map(tuple, a)) == Counter(map(tuple, b)) and Counter(tuple(r)[1:] for r in a) == Counter(rows)
    assert len({r.review_id for r in a}) == len(rows)


def test_training_from_files(spark, small_dir, tmp_path):
    reviews = spark.read.parquet(f"{small_dir}/labelled_reviews.parquet").where("file_name = 'train.csv'").distinct()
    rows = [(r.label, r.title or "", r.review or "") for r in reviews.collect()]
    write_csv(tmp_path / "x.csv", rows)
    found = train_from_files(spark, str(tmp_path), small_dir, f"{tmp_path}/bundle", TrainConfig(max_iter=2)).collect()
    assert {r.model for r in found} == set(MODEL_NAMES)
    bad = sum(label not in ("1", "2") for label, *_ in rows)
    assert all(r.quarantined_rows == bad and r.train_rows + r.heldout_rows == len(rows) - bad for r in found)
    assert load_bundle(spark, f"{tmp_path}/bundle").stem_table.count() > 0


def test_jobs_leave_nothing_cached(spark, small_dir):
    for job in (vocabulary.tfidf_weights, vocabulary.vocabulary_coverage):
        before = spark.sparkContext._jsc.getPersistentRDDs().size()
        job(spark, small_dir).count()
        assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
