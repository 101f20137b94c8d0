"""Jobs on the smallest table set: reference SQL, bundle round trip, evaluation laws, streams."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from revsense.plans import bayes, evaluation, ingest, labelling, monitoring, quality, scoring, text, vocabulary
from revsense.plans.scoring import label_names_of, score_requests
from revsense.plans.training import bundle_for
from revsense.sources.tables import SCORE_REQUESTS
from revsense.streaming import requests as request_jobs

CHECKED = {
    "clean_review_text": (quality.clean_review_text, quality.CLEAN_REVIEW_TEXT_SQL),
    "load_labelled_reviews": (quality.load_labelled_reviews, quality.LOAD_LABELLED_REVIEWS_SQL),
    "label_distribution": (quality.label_distribution, quality.LABEL_DISTRIBUTION_SQL),
    "review_quality_report": (quality.review_quality_report, quality.REVIEW_QUALITY_REPORT_SQL),
    "repeated_review_texts": (quality.repeated_review_texts, quality.REPEATED_REVIEW_TEXTS_SQL),
    "conflicting_labels": (quality.conflicting_labels, quality.CONFLICTING_LABELS_SQL),
    "split_leakage": (quality.split_leakage, quality.SPLIT_LEAKAGE_SQL),
    "vocabulary_shift": (monitoring.vocabulary_shift, monitoring.VOCABULARY_SHIFT_SQL),
    "product_label_balance": (quality.product_label_balance, quality.PRODUCT_LABEL_BALANCE_SQL),
    "late_loaded_reviews": (quality.late_loaded_reviews, quality.LATE_LOADED_REVIEWS_SQL),
    "tokenize_review_text": (text.tokenize_review_text, text.TOKENIZE_REVIEW_TEXT_SQL),
    "remove_stop_words": (text.remove_stop_words, text.REMOVE_STOP_WORDS_SQL),
    "label_dictionary": (labelling.label_dictionary, labelling.LABEL_DICTIONARY_SQL),
    "encode_labels": (labelling.encode_labels, labelling.ENCODE_LABELS_SQL),
    "decode_labels": (labelling.decode_labels, labelling.DECODE_LABELS_SQL),
    "train_test_split": (labelling.train_test_split, labelling.TRAIN_TEST_SPLIT_SQL),
    "split_sizes": (labelling.split_sizes_of, labelling.SPLIT_SIZES_SQL),
    "cross_validation_folds": (labelling.cross_validation_folds, labelling.CROSS_VALIDATION_FOLDS_SQL),
    "ingest_csv_reviews": (ingest.ingest_csv_reviews, ingest.INGEST_CSV_REVIEWS_SQL),
    "stem_token_vocabulary": (text.stem_token_vocabulary, text.STEM_TOKEN_VOCABULARY_SQL),
    "stem_review_tokens": (text.stem_review_tokens, text.STEM_REVIEW_TOKENS_SQL),
    "preprocess_reviews": (text.preprocess_reviews, text.PREPROCESS_REVIEWS_SQL),
    "corpus_token_stats": (text.corpus_token_stats, text.CORPUS_TOKEN_STATS_SQL),
    "review_vocabulary": (vocabulary.review_vocabulary, vocabulary.REVIEW_VOCABULARY_SQL),
    "term_idf": (vocabulary.term_idf, vocabulary.TERM_IDF_SQL),
    "term_counts": (vocabulary.term_counts, vocabulary.TERM_COUNTS_SQL),
    "tfidf_weights": (vocabulary.tfidf_weights, vocabulary.TFIDF_WEIGHTS_SQL),
    "assemble_features": (vocabulary.assemble_features, vocabulary.ASSEMBLE_FEATURES_SQL),
    "vocabulary_coverage": (vocabulary.vocabulary_coverage, vocabulary.VOCABULARY_COVERAGE_SQL),
    "naive_bayes_parameters": (bayes.naive_bayes_parameters, bayes.NAIVE_BAYES_PARAMETERS_SQL),
    "naive_bayes_predictions": (bayes.naive_bayes_predictions, bayes.NAIVE_BAYES_PREDICTIONS_SQL),
    "accuracy": (bayes.accuracy, bayes.ACCURACY_SQL),
    "weighted_precision": (bayes.weighted_precision, bayes.WEIGHTED_PRECISION_SQL),
    "weighted_recall": (bayes.weighted_recall, bayes.WEIGHTED_RECALL_SQL),
    "weighted_f1": (bayes.weighted_f1, bayes.WEIGHTED_F1_SQL),
    "per_class_metrics": (bayes.per_class_metrics, bayes.PER_CLASS_METRICS_SQL),
    "confusion_matrix": (bayes.confusion_matrix, bayes.CONFUSION_MATRIX_SQL),
    "misclassified_reviews": (bayes.misclassified_reviews, bayes.MISCLASSIFIED_REVIEWS_SQL),
    "top_terms_per_class": (bayes.top_terms_per_class, bayes.TOP_TERMS_PER_CLASS_SQL),
    "naive_bayes_holdout_report": (bayes.naive_bayes_holdout_report, bayes.NAIVE_BAYES_HOLDOUT_REPORT_SQL),
    "naive_bayes_multiclass": (bayes.naive_bayes_multiclass, bayes.NAIVE_BAYES_MULTICLASS_SQL),
    "naive_bayes_smoothing_search": (bayes.naive_bayes_smoothing_search, bayes.NAIVE_BAYES_SMOOTHING_SEARCH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(small_dir):
    import os

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in os.listdir(small_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{small_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    job, sql = CHECKED[name]
    df = job(spark, small_dir)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    rel = duck.sql(sql)
    idx = [rel.columns.index(c) for c in df.columns]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert got == want


@pytest.fixture(scope="module")
def bundle(spark, small_dir):
    return bundle_for(spark, small_dir)


def test_bundle_round_trip(spark, small_dir, bundle):
    rows = evaluation.bundle_round_trip(spark, small_dir).collect()
    assert rows and all(r.prediction_before is not None and r.prediction_before == r.prediction_after for r in rows)
    assert {r.model for r in rows} == {"naive_bayes", "logistic_regression", "linear_svm", "ensemble"}


def test_evaluation_laws(spark, small_dir, bundle):
    report = {r.model: r for r in evaluation.evaluate_polarity_models(spark, small_dir).collect()}
    assert set(report) == {"naive_bayes", "logistic_regression", "linear_svm", "ensemble"}
    assert len({r.rows for r in report.values()}) == 1
    for r in report.values():
        assert abs(r.recall - r.accuracy) < 1e-9


def test_decoding_follows_the_dictionary(spark, small_dir, bundle):
    rows = {r.label_index: (r.label, r.display_name) for r in labelling.decode_labels(spark, small_dir).collect()}
    assert rows[-1] == (None, None)
    positive = [i for i, (lab, _) in rows.items() if lab == "2"]
    assert positive and rows[positive[0]][1] == "Positive"


def test_scoring_stream_equals_batch_and_restart_adds_nothing(spark, small_dir, bundle, tmp_path):
    names = label_names_of(spark, small_dir)
    t0 = dt.datetime(2026, 5, 1, 10, 0, 0)
    # Requests made up for the test: id 2 is resent in a later file, id 1 in the same one; id 3 has a null review.
    first = [
        (1, t0, t0 + dt.timedelta(minutes=9), "web", 5, "Great phone", "Works well, love it"),
        (1, t0, t0, "web", 5, "Great phone", "Works well, love it"),
        (2, t0, t0 + dt.timedelta(minutes=1), "api", None, "Broken", "Stopped after a day"),
        (3, t0 - dt.timedelta(days=2), t0 + dt.timedelta(minutes=2), "bulk", 7, None, None),
    ]
    second = [
        (2, t0, t0 + dt.timedelta(hours=3), "api", None, "Broken", "Stopped after a day"),
        (4, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=4), "web", 5, "ok", "fine"),
    ]
    landing = tmp_path / "landing"
    spark.createDataFrame(first, SCORE_REQUESTS).coalesce(1).write.parquet(str(landing / "chunk_0000"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        stream = spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/chunk_*")
        request_jobs.start_scoring(stream, bundle, names, out, cp).awaitTermination()

    run()
    spark.createDataFrame(second, SCORE_REQUESTS).coalesce(1).write.parquet(str(landing / "chunk_0001"))
    run()
    run()
    streamed = request_jobs.read_scored(spark, out).collect()
    assert sorted(r.request_id for r in streamed) == [1, 2, 3, 4]
    batch = score_requests(spark.createDataFrame(first + second, SCORE_REQUESTS), bundle, names)
    want = {r.request_id: tuple(r) for r in batch.collect()}
    for r in streamed:
        assert tuple(r)[:7] == want[r.request_id]
    firsts = {r.request_id: r.first_received_at for r in streamed}
    assert firsts[1] == t0 and firsts[2] == t0 + dt.timedelta(minutes=1)
    mix = request_jobs.read_prediction_mix(spark, out).collect()
    assert sum(r.requests for r in mix) == 4
    assert any(r.window_start == t0 - dt.timedelta(days=2) for r in mix)


def test_dedupe_stream_counts_resends_across_restarts(spark, tmp_path):
    t0 = dt.datetime(2026, 5, 1, 10, 0, 0)
    rows = [(1, t0, t0, "web", None, "a", "b"), (1, t0, t0 + dt.timedelta(days=1), "web", None, "a", "b"),
            (2, t0, t0, "api", 3, None, "c")]
    landing = tmp_path / "landing"
    spark.createDataFrame(rows[:2] + rows[2:], SCORE_REQUESTS).where("received_at = timestamp'2026-05-01 10:00:00'") \
        .coalesce(1).write.parquet(str(landing / "chunk_0000"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        stream = spark.readStream.schema(SCORE_REQUESTS).option("maxFilesPerTrigger", 1).parquet(f"{landing}/chunk_*")
        request_jobs.start_dedupe(stream, out, cp).awaitTermination()

    run()
    spark.createDataFrame([rows[1]], SCORE_REQUESTS).coalesce(1).write.parquet(str(landing / "chunk_0001"))
    run()
    got = {r.request_id: r for r in request_jobs.read_dedupe(spark, out).collect()}
    assert got[1].copies == 2 and got[2].copies == 1
    assert got[1].first_received_at == t0 and got[1].last_received_at == t0 + dt.timedelta(days=1)


def test_score_review_requests_one_row_per_request(spark, small_dir, bundle):
    df = scoring.score_review_requests(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id").distinct().count()
    assert df.count() == n == df.select("request_id").distinct().count()
    assert df.where(F.col("vote").isNull() | F.col("nb_prediction").isNull()).count() == 0
    assert not math.isnan(n)


def test_sketches_stay_within_their_bounds(spark, small_dir):
    from revsense.plans.corpus import ReviewCorpus

    corpus = ReviewCorpus(spark, small_dir)
    terms = corpus.terms()
    exact = {
        r.field: r.n
        for r in terms.select("field", F.explode("terms").alias("t")).groupBy("field")
        .agg(F.countDistinct("t").alias("n")).collect()
    }
    for r in text.approx_distinct_terms(spark, small_dir).collect():
        assert abs(r.estimated_terms - exact[r.field]) <= 0.05 * exact[r.field]

    body = terms.where(F.col("field") == "review").select(F.explode("terms").alias("term"))
    true = {r.term: r["count"] for r in body.groupBy("term").count().collect()}
    total = sum(true.values())
    top = text.approx_top_terms(spark, small_dir).collect()
    assert len(top) <= 100 and [r.rank for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.estimated_count - true[r.term]) <= 0.001 * total
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    reported = {r.term for r in top}
    assert all(t in reported for t, c in true.items() if c > hundredth + 0.002 * total)


def test_bundle_naive_bayes_row_equals_the_exact_metrics(spark, small_dir, bundle):
    nb = {r.model: r for r in evaluation.evaluate_polarity_models(spark, small_dir).collect()}["naive_bayes"]
    acc = bayes.accuracy(spark, small_dir).first()
    assert nb.rows == acc.rows and nb.accuracy == round(acc.accuracy, 6)
    assert nb.precision == round(bayes.weighted_precision(spark, small_dir).first()[0], 6)
    assert nb.f1 == round(bayes.weighted_f1(spark, small_dir).first()[0], 6)
    left = evaluation.predict_all_models(spark, small_dir).select("review_id", "nb_prediction")
    right = bayes.naive_bayes_predictions(spark, small_dir).select("review_id", "prediction")
    assert left.join(right, "review_id").where("nb_prediction <> prediction").count() == 0


def test_missing_bundle_or_column_fails_early(spark, small_dir, bundle, tmp_path):
    from revsense.sources.bundle import BundleError, load_bundle, save_bundle
    from revsense.sources.reviews import load_reviews

    with pytest.raises(BundleError):
        load_bundle(spark, str(tmp_path / "nothing_here"))
    base = save_bundle(spark, bundle, str(tmp_path / "b"))
    assert load_bundle(spark, str(tmp_path / "b")).labels == bundle.labels
    import shutil

    shutil.rmtree(base.replace("file:", "") + "/naive_bayes")
    with pytest.raises(BundleError):
        load_bundle(spark, str(tmp_path / "b"))
    rows = load_reviews(spark, small_dir).drop("label")
    with pytest.raises(ValueError):
        evaluation.score_labelled(rows, bundle)


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("job", [vocabulary.assemble_features, vocabulary.vocabulary_coverage])
def test_terms_stay_with_their_review(spark, small_dir, job):
    assert not [line for line in _plan(job(spark, small_dir)) if "hashpartitioning(review_id" in line]


def test_only_test_reviews_are_read_for_their_text(spark, small_dir):
    scans = [line for line in _plan(bayes.misclassified_reviews(spark, small_dir)) if "Scan parquet" in line]
    assert scans and all("EqualTo(file_name,test.csv)" in line for line in scans)
