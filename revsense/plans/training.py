"""Training: featurise, tune three classifiers by 3-fold CV, refit, save a bundle.

``train`` follows the original job: vocabulary, IDF and label dictionary are
fitted on every accepted train row (``fit_on='all'``), the models on the
training side of the keyed 80/20 split.  Every grid point is scored on every
fold by weighted F1; the best mean wins (earliest point on a tie) and is
refitted on the whole training side.

``train_to`` saves a bundle at a path of the caller's choice, where any later
application loads it with ``load_bundle``.  ``bundle_for`` is the model
registry used by evaluation and scoring: the bundle for a given input and
configuration lives at a path derived from the input files' names, sizes and
modification times plus the configuration, under the shared folder of
``spark.checkpoint.dir``, so it is trained once and then loaded, also by
later applications.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TRAIN_FILE, TrainConfig
from revsense.operators import models as M
from revsense.operators.linear_fits import LinearFit, LinearRows
from revsense.operators.tuning import Candidate, cross_validate, pick_best
from revsense.plans.corpus import ReviewCorpus
from revsense.session import durable_path, file_fingerprint
from revsense.sources.bundle import Bundle, latest_version, load_bundle, save_bundle
from revsense.sources.reviews import label_quarantine
from revsense.sources.tables import table_path


# Part of every registry key: raise it when bundles of older code must not be reused.
BUNDLE_FORMAT = 3


def naive_bayes_candidate(classes: int, smoothings: tuple) -> Candidate:
    """Naive Bayes with a point for each smoothing value."""
    fit = partial(M.naive_bayes_of_folds, classes=classes, smoothings=smoothings)
    return Candidate("naive_bayes", M.predict_naive_bayes, fit_folds=fit)


def candidates(config: TrainConfig, classes: int) -> tuple[list[Candidate], dict]:
    """The three tuned models with their grids, and each point's parameters."""
    c = config
    cands = [
        naive_bayes_candidate(classes, (c.nb_smoothing,)),
        Candidate("logistic_regression", M.predict_logistic, tuple(LinearFit("logistic", r, e) for r, e in c.lr_grid)),
        Candidate("linear_svm", M.predict_svm, tuple(LinearFit("svm", r) for r in c.svm_grid)),
    ]
    params = {
        "naive_bayes": [(None, None, c.nb_smoothing)],
        "logistic_regression": [(r, e, None) for r, e in c.lr_grid],
        "linear_svm": [(r, None, None) for r in c.svm_grid],
    }
    return cands, params


def tune_models(train: DataFrame, config: TrainConfig, classes: int) -> tuple[dict, list]:
    """Cross-validate the three grids and take each best point's model of all of ``train``.

    Returns the fitted models and the fold scores as rows
    (model, reg_param, elastic_net_param, smoothing, point, fold, f1, is_best).
    """
    cands, params = candidates(config, classes)
    passes = min(config.parallelism, train.sparkSession.sparkContext.defaultParallelism)
    best, scores = {}, []
    with LinearRows(train, classes, "fold") as rows:
        fit = partial(rows.fit, max_iter=config.max_iter)
        fold_scores, fitted = cross_validate(train, cands, config.num_folds, passes, fit_linear=fit)
        for cand in cands:
            b, _means = pick_best(fold_scores[cand.name], len(params[cand.name]))
            best[cand.name] = b
            for point, fold, f1 in fold_scores[cand.name]:
                reg, enet, smooth = params[cand.name][point]
                scores.append(
                    {"model": cand.name, "point": point, "fold": fold, "f1": f1,
                     "reg_param": reg, "elastic_net_param": enet, "smoothing": smooth,
                     "is_best": point == b}
                )
        return {name: fitted[name, point] for name, point in best.items()}, scores


def train(corpus: ReviewCorpus, fit_on: str = "all") -> Bundle:
    """Fit features, dictionary and the three tuned classifiers.

    Train-file rows with a null or unknown label go to a quarantine table with
    their reason; ``info["quarantine"]`` names it.  The bundle itself is not saved.
    """
    cfg = corpus.config
    labels = corpus.labels(fit_on)
    if len(labels) < 2:
        raise ValueError("training needs at least two classes among accepted rows")
    train_frame = corpus.training_frame(fit_on)
    models, scores = tune_models(train_frame, cfg, len(labels))
    vocab = corpus.vocabulary(fit_on)
    quarantine = write_quarantine(corpus)
    sides = {r["side"]: r["count"] for r in corpus.sides.groupBy("side").count().collect()}
    info = {
        "config": cfg.to_dict(),
        "text_fields": list(corpus.fields),
        "fit_on": fit_on,
        "vocabulary_sizes": vocab.sizes,
        "cv_scores": scores,
        "counts": {
            "train_rows": sides.get("train", 0),
            "heldout_rows": sides.get("heldout", 0),
            "quarantined_rows": corpus.spark.read.parquet(quarantine).count(),
        },
        "quarantine": quarantine,
        "label_names": corpus.label_names,
    }
    return Bundle(corpus.features_model(fit_on), labels, models, info, corpus.stems if cfg.stem else None)


def write_quarantine(corpus: ReviewCorpus) -> str:
    """Write the train-file rows that training leaves out, with ``reason``; returns the table's path.

    A reason that given reviews already carry is kept.
    """
    path = durable_path(corpus.spark, "quarantine", uuid.uuid4().hex)
    reason = label_quarantine(corpus.valid_labels)
    rows = corpus.select_reviews((F.col("file_name") == TRAIN_FILE) & reason.isNotNull())
    kept = F.coalesce("reason", reason) if "reason" in rows.columns else reason
    rows.withColumn("reason", kept).write.parquet(path)
    return path


def train_to(
    spark: SparkSession, tables_dir: str, path: str, config: TrainConfig | None = None, fit_on: str = "all"
) -> Bundle:
    """Train on the tables and save the bundle at ``path`` as its newest version."""
    bundle = train(ReviewCorpus(spark, tables_dir, config), fit_on)
    save_bundle(spark, bundle, path)
    return bundle


def bundle_path(
    spark: SparkSession,
    tables_dir: str,
    config: TrainConfig | None = None,
    fit_on: str = "all",
    reviews: str = "labelled_reviews",
    scope: str = "",
) -> str:
    """Where the registry keeps the bundle of these tables and settings.

    ``reviews`` names the table trained on and ``scope`` the part of it, if not all.
    """
    parts = {
        "format": BUNDLE_FORMAT,
        "tables": [file_fingerprint(spark, table_path(tables_dir, t)) for t in (reviews, "label_names", "stop_words")],
        "config": (config or TrainConfig()).to_dict(),
        "fit_on": fit_on,
        "scope": scope,
    }
    key = hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:24]
    return durable_path(spark, "bundles", key)


_LOADED: dict = {}
_FITTED: dict = {}


def registered_bundle(spark: SparkSession, path: str, fit: Callable[[], Bundle]) -> Bundle:
    """The bundle saved at a registry path; ``fit`` makes it when there is none yet."""
    memo = (id(spark.sparkContext), path)
    if memo not in _LOADED:
        if latest_version(spark, path) is None:
            _FITTED[memo] = fit()
            save_bundle(spark, _FITTED[memo], path)
        _LOADED[memo] = load_bundle(spark, path)
    return _LOADED[memo]


def bundle_for(
    spark: SparkSession, tables_dir: str, config: TrainConfig | None = None, fit_on: str = "all"
) -> Bundle:
    """The bundle for these tables and settings: loaded when saved before, else trained and saved."""
    path = bundle_path(spark, tables_dir, config, fit_on)
    return registered_bundle(spark, path, lambda: train(ReviewCorpus(spark, tables_dir, config), fit_on))


def fitted_bundle(spark: SparkSession, tables_dir: str) -> Bundle:
    """The bundle as this application fitted it, never saved or loaded; fitted now if it was not yet."""
    bundle_for(spark, tables_dir)
    memo = (id(spark.sparkContext), bundle_path(spark, tables_dir))
    if memo not in _FITTED:
        _FITTED[memo] = train(ReviewCorpus(spark, tables_dir))
    return _FITTED[memo]


def training_report(bundle: Bundle) -> list[dict]:
    """One row per model: chosen parameters, mean CV F1 and the row counts."""
    out = []
    counts = bundle.info["counts"]
    for name in ("naive_bayes", "logistic_regression", "linear_svm"):
        rows = [s for s in bundle.info["cv_scores"] if s["model"] == name and s["is_best"]]
        mean = sum(s["f1"] for s in rows) / len(rows)
        first = rows[0]
        out.append(
            {"model": name, "reg_param": first["reg_param"], "elastic_net_param": first["elastic_net_param"],
             "smoothing": first["smoothing"], "mean_cv_f1": mean, **counts}
        )
    return out


def train_polarity_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (or load) the bundle and report each model's chosen point and row counts."""
    return report_frame(spark, bundle_for(spark, tables_dir))


def report_frame(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """``training_report`` as a DataFrame."""
    return spark.createDataFrame(
        [
            (r["model"], r["reg_param"], r["elastic_net_param"], r["smoothing"], r["mean_cv_f1"],
             r["train_rows"], r["heldout_rows"], r["quarantined_rows"])
            for r in training_report(bundle)
        ],
        "model string, reg_param double, elastic_net_param double, smoothing double, mean_cv_f1 double, "
        "train_rows bigint, heldout_rows bigint, quarantined_rows bigint",
    )


def cross_validate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of every grid point of every model on every fold, from the training run."""
    scores = bundle_for(spark, tables_dir).info["cv_scores"]
    return spark.createDataFrame(
        [(s["model"], s["reg_param"], s["elastic_net_param"], s["fold"], s["f1"]) for s in scores],
        "model string, reg_param double, elastic_net_param double, fold int, f1 double",
    )


def grid_search_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fold F1 per grid point and the chosen (refitted) point of each model."""
    scores = bundle_for(spark, tables_dir).info["cv_scores"]
    points: dict = {}
    for s in scores:
        key = (s["model"], s["point"])
        points.setdefault(key, {"s": s, "f1": []})["f1"].append(s["f1"])
    rows = [
        (k[0], v["s"]["reg_param"], v["s"]["elastic_net_param"], sum(v["f1"]) / len(v["f1"]), bool(v["s"]["is_best"]))
        for k, v in sorted(points.items())
    ]
    return spark.createDataFrame(
        rows, "model string, reg_param double, elastic_net_param double, mean_f1 double, is_best boolean"
    )

