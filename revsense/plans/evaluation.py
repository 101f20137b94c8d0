"""Evaluation with a bundle: test-file and held-out reports, votes and disagreement.

Labels are encoded through the bundle's own dictionary as exact strings;
null and unseen labels become -1, stay in, and count as errors.  Nothing is
refitted: text goes through the bundle's frozen feature pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import ENSEMBLE, TEST_FILE
from revsense.functions.labels import encode_label
from revsense.operators import metrics
from revsense.plans.corpus import ReviewCorpus
from revsense.plans.scoring import PREDICTIONS, require_columns, score_frame
from revsense.plans.training import bundle_for, fitted_bundle
from revsense.session import fresh_path
from revsense.sources.bundle import Bundle, load_bundle, save_bundle
from revsense.sources.reviews import load_reviews


def score_labelled(rows: DataFrame, bundle: Bundle) -> DataFrame:
    """(review_id, label_index, nb/lr/svm predictions, vote) for labelled rows."""
    require_columns(rows, ["review_id", "label", *bundle.fields], "labelled input")
    scored = score_frame(rows, bundle, keep=("review_id", "label"), id_col="review_id")
    return scored.withColumn("label_index", encode_label("label", bundle.labels))


def report(scored: DataFrame) -> DataFrame:
    """Four rows: each model and the ensemble, six-decimal metrics."""
    cols = {**PREDICTIONS, ENSEMBLE: "vote"}
    return metrics.compare_models(scored, "label_index", cols, digits=6)


def _test_scored(spark: SparkSession, tables_dir: str, bundle: Bundle | None = None) -> DataFrame:
    bundle = bundle or bundle_for(spark, tables_dir)
    return score_labelled(load_reviews(spark, tables_dir, F.col("file_name") == TEST_FILE), bundle)


def evaluate_on_test_file(spark: SparkSession, tables_dir: str, bundle: Bundle) -> DataFrame:
    """The four-row report of a given bundle on the test file."""
    return report(_test_scored(spark, tables_dir, bundle))


def evaluate_polarity_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 on the test file, per model and for the vote."""
    return report(_test_scored(spark, tables_dir))


def heldout_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report on the held-out side of the keyed split."""
    bundle = bundle_for(spark, tables_dir)
    held = ReviewCorpus(spark, tables_dir).sides.where(F.col("side") == "heldout")
    return report(score_labelled(held, bundle))


def predict_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, label_index, nb_prediction, lr_prediction, svm_prediction) on the test file."""
    return _test_scored(spark, tables_dir).select(
        "review_id", "label_index", "nb_prediction", "lr_prediction", "svm_prediction"
    )


def majority_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, three votes, vote) on the test file."""
    return _test_scored(spark, tables_dir).select(
        "review_id", "nb_prediction", "lr_prediction", "svm_prediction", "vote"
    )


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and correct votes per combination of the three predictions."""
    s = _test_scored(spark, tables_dir)
    return s.groupBy("nb_prediction", "lr_prediction", "svm_prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("vote") == F.col("label_index")).cast("int")).cast("bigint").alias("correct"),
    )


def bundle_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of a bundle as fitted, and after saving it and loading it in a new session."""
    bundle = fitted_bundle(spark, tables_dir)
    path = fresh_path(spark, "round_trip")
    save_bundle(spark, bundle, path)
    other = spark.newSession()
    reloaded = load_bundle(other, path)

    def long(session, b):
        s = score_labelled(load_reviews(session, tables_dir, F.col("file_name") == TEST_FILE), b)
        pairs = F.array(
            *[
                F.struct(F.lit(m).alias("model"), F.col(c).alias("p"))
                for m, c in [("naive_bayes", "nb_prediction"), ("logistic_regression", "lr_prediction"),
                             ("linear_svm", "svm_prediction"), ("ensemble", "vote")]
            ]
        )
        return s.select("review_id", F.inline(pairs))

    before = long(spark, bundle).withColumnRenamed("p", "prediction_before")
    after_path = fresh_path(spark, "round_trip_scores")
    long(other, reloaded).withColumnRenamed("p", "prediction_after").write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, ["review_id", "model"], "full")
