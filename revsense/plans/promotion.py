"""Retraining: compare a bundle of all reviews with the one in service and keep the better one there."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import ENSEMBLE, TrainConfig
from revsense.plans.corpus import ReviewCorpus
from revsense.plans.evaluation import evaluate_on_test_file
from revsense.plans.training import bundle_for, bundle_path, registered_bundle, train
from revsense.session import durable_path
from revsense.sources.bundle import put_in_service
from revsense.sources.reviews import load_reviews

LAST_TRAINING = datetime(2026, 1, 1, tzinfo=timezone.utc)


def retrain_and_promote(
    spark: SparkSession,
    tables_dir: str,
    last_training: datetime = LAST_TRAINING,
    service_path: str | None = None,
    config: TrainConfig | None = None,
) -> DataFrame:
    """Per bundle and model: row counts, test-file accuracy and F1, and which bundle is in service.

    'current' is trained on the reviews loaded before ``last_training``,
    'candidate' on all.  The candidate goes into service unless the current
    bundle's vote has a larger F1.  Scoring programs load the bundle in service
    with ``load_bundle_in_service``; the current one serves until the change.
    """
    service_path = service_path or durable_path(spark, "service")
    bundles = {}
    reviews = load_reviews(spark, tables_dir, F.col("loaded_at") < F.lit(last_training))
    past = ReviewCorpus(spark, tables_dir, config, reviews)
    if not past.sides.isEmpty():
        path = bundle_path(spark, tables_dir, config, scope=f"loaded before {last_training.isoformat()}")
        bundles["current"] = registered_bundle(spark, path, lambda: train(past))
        put_in_service(spark, path, service_path)
    bundles["candidate"] = bundle_for(spark, tables_dir, config)
    # Four rows a bundle.
    reports = {name: evaluate_on_test_file(spark, tables_dir, b).collect() for name, b in bundles.items()}
    vote_f1 = {name: next(r["f1"] for r in rows if r["model"] == ENSEMBLE) or 0.0 for name, rows in reports.items()}
    chosen = "current" if vote_f1.get("current", -1.0) > vote_f1["candidate"] else "candidate"
    if chosen == "candidate":
        put_in_service(spark, bundle_path(spark, tables_dir, config), service_path)
    return spark.createDataFrame(
        [
            (name, r["model"], bundles[name].info["counts"]["train_rows"], r["rows"], r["accuracy"], r["f1"], name == chosen)
            for name, rows in reports.items()
            for r in rows
        ],
        "bundle string, model string, train_rows bigint, test_rows bigint, accuracy double, f1 double, in_service boolean",
    )
