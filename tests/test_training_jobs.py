"""Training, tuning, votes and retraining on the smallest table set."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revsense.config import MODEL_NAMES, TrainConfig
from revsense.plans import evaluation, labelling, linear, monitoring, promotion, raw_files, scoring, training
from revsense.sources.bundle import BundleError, load_bundle, load_bundle_in_service
from revsense.sources.reviews import load_reviews

# Few solver steps: these tests look at counts and rules, not at accuracy.
QUICK = TrainConfig(max_iter=3)
FOUR = {*MODEL_NAMES, "ensemble"}


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return training.bundle_for(spark, small_dir)


@pytest.fixture(scope="module")
def reviews(spark, small_dir):
    return load_reviews(spark, small_dir).persist()


def test_training_counts_and_quarantine(spark, small_dir, reviews, bundle):
    rows = training.train_polarity_models(spark, small_dir).collect()
    assert {r.model for r in rows} == set(MODEL_NAMES)
    n = reviews.where("file_name = 'train.csv'").count()
    bad = reviews.where("file_name = 'train.csv' AND (label IS NULL OR label NOT IN ('1', '2'))")
    for r in rows:
        assert r.train_rows + r.heldout_rows + r.quarantined_rows == n and r.quarantined_rows == bad.count()
    written = spark.read.parquet(bundle.info["quarantine"])
    assert {r.review_id for r in written.collect()} == {r.review_id for r in bad.collect()}
    assert all(r.reason == ("null_label" if r.label is None else "unknown_label") for r in written.collect())


def test_every_point_is_scored_on_every_fold_and_the_best_mean_wins(spark, small_dir, bundle):
    folds = training.cross_validate_models(spark, small_dir).collect()
    assert len(folds) == 21 and len({tuple(r)[:4] for r in folds}) == 21
    points = training.grid_search_models(spark, small_dir).collect()
    assert Counter(r.model for r in points) == {"naive_bayes": 1, "logistic_regression": 4, "linear_svm": 2}
    for name in MODEL_NAMES:
        best = [r for r in points if r.model == name and r.is_best]
        assert len(best) == 1 and best[0].mean_f1 == max(r.mean_f1 for r in points if r.model == name)


def test_votes(spark, small_dir, reviews, bundle):
    votes = evaluation.majority_vote(spark, small_dir).collect()
    for r in votes:
        three = [r.nb_prediction, r.lr_prediction, r.svm_prediction]
        assert r.vote == max(three, key=lambda p: (three.count(p), -three.index(p)))
    assert len(votes) == reviews.where("file_name = 'test.csv'").count()
    patterns = evaluation.model_disagreement(spark, small_dir).collect()
    assert sum(r["rows"] for r in patterns) == len(votes)
    vote_row = {r.model: r for r in evaluation.evaluate_polarity_models(spark, small_dir).collect()}["ensemble"]
    assert round(sum(r.correct for r in patterns) / len(votes), 6) == vote_row.accuracy
    held = evaluation.heldout_model_report(spark, small_dir).collect()
    sizes = {r.side: r["rows"] for r in labelling.split_sizes_of(spark, small_dir).collect()}
    assert {r.model for r in held} == FOUR and {r.rows for r in held} == {sizes["heldout"]}


def test_reports_without_rows_keep_their_models(spark, reviews, bundle):
    rows = evaluation.report(evaluation.score_labelled(reviews.limit(0), bundle)).collect()
    assert {r.model for r in rows} == FOUR and all(r.rows == 0 and r.accuracy is None for r in rows)


def test_explained_votes(spark, small_dir, bundle):
    rows = scoring.explain_votes(spark, small_dir).collect()
    assert set(Counter(r.request_id for r in rows).values()) == {4}
    assert all(r.label == bundle.labels[r.label_index] for r in rows)
    assert {(r.label, r.display_name) for r in rows} <= {("1", "Negative"), ("2", "Positive")}


def test_drift_sums_to_zero_in_every_week(spark, small_dir, bundle):
    weeks = {}
    for r in monitoring.model_drift_by_week(spark, small_dir).collect():
        assert r.week_start.weekday() == 0
        weeks.setdefault(r.week_start, []).append(r)
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id").distinct().count()
    assert sum(rows[0].requests for rows in weeks.values()) == requests
    for rows in weeks.values():
        assert len(rows) == len(bundle.labels) and sum(r.votes for r in rows) == rows[0].requests
        assert abs(sum(r.share for r in rows) - 1) < 1e-9 and abs(sum(r.drift for r in rows)) < 1e-9


def test_a_saved_bundle_is_found_without_fitting(spark, small_dir, bundle, monkeypatch):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert training.bundle_path(spark, small_dir).startswith(f"{root}/revsense/")
    # What a later application sees: the folder, but nothing in memory.
    monkeypatch.setattr(training, "_LOADED", {})
    monkeypatch.setattr(training, "train", lambda *_: pytest.fail("fitted again"))
    assert training.bundle_for(spark, small_dir).labels == bundle.labels


def test_file_condition_reaches_the_scan(spark, small_dir):
    plan = load_reviews(spark, small_dir, F.col("file_name") == "test.csv")._jdf.queryExecution().toString()
    assert "EqualTo(file_name,test.csv)" in plan


def test_raw_files(spark, small_dir, bundle):
    records = spark.read.parquet(f"{small_dir}/landing_records.parquet")
    n = records.where("file_name LIKE '%.csv' OR file_name LIKE '%.jsonl'").count()
    rows = raw_files.train_from_raw_files(spark, small_dir, QUICK).collect()
    assert {r.model for r in rows} == set(MODEL_NAMES)
    assert all(r.train_rows + r.heldout_rows + r.quarantined_rows == n for r in rows)
    saved = load_bundle(spark, training.bundle_path(spark, small_dir, QUICK, reviews="landing_records"))
    quarantined = spark.read.parquet(saved.info["quarantine"])
    assert quarantined.where("reason IS NULL OR body IS NULL").count() == 0
    report = raw_files.evaluate_raw_files(spark, small_dir, training.bundle_path(spark, small_dir, QUICK, reviews="landing_records")).collect()
    assert {r.model for r in report} == FOUR and all(0 < r.rows <= n and r.recall == r.accuracy for r in report)


def test_promotion_keeps_the_better_bundle_in_service(spark, small_dir, reviews, tmp_path, monkeypatch):
    service = str(tmp_path / "service")
    rows = promotion.retrain_and_promote(spark, small_dir, service_path=service, config=QUICK).collect()
    assert Counter(r.bundle for r in rows) == {"current": 4, "candidate": 4}
    chosen = {r.bundle for r in rows if r.in_service}
    vote = {r.bundle: r for r in rows if r.model == "ensemble"}
    assert chosen == {"current" if vote["current"].f1 > vote["candidate"].f1 else "candidate"}
    assert vote["current"].train_rows < vote["candidate"].train_rows
    assert load_bundle_in_service(spark, service).info["counts"]["train_rows"] == vote[chosen.pop()].train_rows
    # Scoring loads it and fits nothing.
    monkeypatch.setattr(training, "train", lambda *_: pytest.fail("fitted again"))
    scored = scoring.score_in_service(spark, small_dir, str(tmp_path / "scored"), service)
    requests = spark.read.parquet(f"{small_dir}/score_requests.parquet")
    assert scored.count() == scored.select("request_id").distinct().count() == requests.select("request_id").distinct().count()


def test_a_missing_bundle_is_an_early_error(spark, small_dir, tmp_path):
    with pytest.raises(BundleError):
        load_bundle_in_service(spark, str(tmp_path / "none"))
    with pytest.raises(BundleError):
        raw_files.evaluate_raw_files(spark, small_dir, str(tmp_path / "none"))


def test_backtest_uses_only_what_was_known(spark, small_dir, reviews):
    rows = {r.quarter_start.isoformat(): r for r in monitoring.backtest_by_quarter(spark, small_dir).collect()}
    accepted = reviews.where("file_name = 'train.csv' AND label IN ('1', '2')")
    for start, end in [("2024-07-01", "2024-10-01"), ("2026-01-01", "2026-04-01")]:
        known = accepted.where(f"posted_at < timestamp'{start}' AND loaded_at < timestamp'{start}'")
        posted = accepted.where(f"posted_at >= timestamp'{start}' AND posted_at < timestamp'{end}'")
        assert (rows[start].train_rows, rows[start].test_rows) == (known.count(), posted.count())


@pytest.mark.parametrize("job", [linear.logistic_regression_model, linear.linear_svm_model, linear.one_vs_rest_svm])
def test_linear_models_beat_guessing(spark, data_root, job):
    rows = job(spark, os.path.join(data_root, "sf0.01")).select("label_index", "prediction").collect()
    assert sum(r.label_index == r.prediction for r in rows) / len(rows) > 0.6
