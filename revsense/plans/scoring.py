"""Scoring with a bundle: three predictions, their vote, raw label and display name.

``score_frame`` is shared by batch evaluation, batch scoring and the
streaming jobs: the bundle's frozen feature pipeline, then naive Bayes,
logistic regression and one-vs-rest SVM chained on the same rows (one pass,
no joins), then the vote.  Every step is a per-row JVM expression, so it
runs unchanged on streaming frames.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import decode_label, display_name
from revsense.functions.vote import majority_vote
from revsense.operators import features as feat
from revsense.operators import models as M
from revsense.plans.training import bundle_for
from revsense.session import durable_path, fresh_path
from revsense.sources.bundle import Bundle, load_bundle_in_service
from revsense.sources.requests import first_arrivals
from revsense.sources.reviews import label_names_map
from revsense.sources.tables import read_table

PREDICTIONS = {
    "naive_bayes": "nb_prediction",
    "logistic_regression": "lr_prediction",
    "linear_svm": "svm_prediction",
}


def require_columns(df: DataFrame, cols, what: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")


def score_frame(df: DataFrame, bundle: Bundle, keep=(), id_col: str | None = None) -> DataFrame:
    """Add nb_prediction, lr_prediction, svm_prediction and vote to rows holding the text fields.

    With ``id_col`` (a unique row key) the batch path is used, which stems many
    rows at a time.  Without it every step is a per-row expression, which also
    runs on streaming frames.
    """
    require_columns(df, bundle.fields, "input")
    base = df.select(*dict.fromkeys([*keep, *bundle.fields]))
    if id_col is None:
        f = bundle.features.transform(base)
    else:
        stages = bundle.features.stages
        prep = PipelineModel(stages[: feat.PREPARATION_STAGES])
        f = PipelineModel(stages[feat.PREPARATION_STAGES :]).transform(
            feat.prepare_with(prep, base, id_col, bundle.fields, bundle.stems, keep)
        )
    f = M.predict_naive_bayes(f, bundle.models["naive_bayes"], "nb_prediction")
    f = M.predict_logistic(f, bundle.models["logistic_regression"], "lr_prediction")
    f = M.predict_svm(f, bundle.models["linear_svm"], "svm_prediction")
    f = f.withColumn("vote", majority_vote("nb_prediction", "lr_prediction", "svm_prediction"))
    return f.select(*keep, "nb_prediction", "lr_prediction", "svm_prediction", "vote")


def with_vote_names(df: DataFrame, bundle: Bundle, names: dict) -> DataFrame:
    """Add the dictionary label of the vote and its display name."""
    return df.withColumn("label", decode_label("vote", bundle.labels)).withColumn(
        "display_name", display_name("label", names)
    )


def label_names_of(spark: SparkSession, tables_dir: str) -> dict:
    return label_names_map(read_table(spark, tables_dir, "label_names"))


def score_requests(requests: DataFrame, bundle: Bundle, names: dict) -> DataFrame:
    """One scored row per request_id, from its earliest arrival."""
    distinct = first_arrivals(requests)
    scored = score_frame(distinct, bundle, keep=("request_id",), id_col="request_id")
    return with_vote_names(scored, bundle, names).select(
        "request_id", "nb_prediction", "lr_prediction", "svm_prediction", "vote", "label", "display_name"
    )


def score_review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every request with the bundle, write them to a table keyed by request_id, read it back."""
    bundle = bundle_for(spark, tables_dir)
    requests = read_table(spark, tables_dir, "score_requests")
    out = fresh_path(spark, "scored_requests")
    score_requests(requests, bundle, label_names_of(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def score_in_service(
    spark: SparkSession, tables_dir: str, out_path: str, service_path: str | None = None
) -> DataFrame:
    """Score every request with the bundle in service into a table at ``out_path``; nothing is fitted."""
    bundle = load_bundle_in_service(spark, service_path or durable_path(spark, "service"))
    requests = read_table(spark, tables_dir, "score_requests")
    score_requests(requests, bundle, label_names_of(spark, tables_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def explain_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request and model (and the ensemble): class index, raw label and display name."""
    bundle = bundle_for(spark, tables_dir)
    names = label_names_of(spark, tables_dir)
    scored = score_requests(read_table(spark, tables_dir, "score_requests"), bundle, names)
    answers = F.array(
        *[
            F.struct(F.lit(m).alias("model"), F.col(c).alias("label_index"))
            for m, c in [*PREDICTIONS.items(), ("ensemble", "vote")]
        ]
    )
    long = scored.select("request_id", F.inline(answers))
    return long.withColumn("label", decode_label("label_index", bundle.labels)).withColumn(
        "display_name", display_name("label", names)
    )
