"""Single linear models on the polarity features: logistic regression, SVM, one-vs-rest.

Features and dictionary are fitted on every accepted train row; models train
on the keyed training side and predict the held-out side.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from revsense.operators import models as M
from revsense.operators.linear_fits import LinearFit, fit_linear
from revsense.plans.corpus import ReviewCorpus


def _heldout(corpus: ReviewCorpus) -> DataFrame:
    return corpus.vectors(corpus.heldout_rows())


def _fitted(corpus: ReviewCorpus, fit: LinearFit) -> Model:
    return fit_linear(corpus.training_frame(), fit, len(corpus.labels()), corpus.config.max_iter)


def logistic_regression_model(spark: SparkSession, tables_dir: str, reg: float = 0.01, enet: float = 0.0) -> DataFrame:
    """(review_id, label_index, prediction) from elastic-net logistic regression."""
    corpus = ReviewCorpus(spark, tables_dir)
    model = _fitted(corpus, LinearFit("logistic", reg, enet))
    return M.predict_logistic(_heldout(corpus), model, "prediction").select("review_id", "label_index", "prediction")


def linear_svm_model(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """(review_id, label_index, prediction, margin) from a binary hinge-loss classifier."""
    corpus = ReviewCorpus(spark, tables_dir)
    if len(corpus.labels()) != 2:
        raise ValueError("a single linear SVM needs exactly two classes; use one_vs_rest_svm")
    model = _fitted(corpus, LinearFit("svm", reg))
    return M.predict_linear_svm(_heldout(corpus), model, "prediction", "margin").select(
        "review_id", "label_index", "prediction", "margin"
    )


def one_vs_rest_svm(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """(review_id, label_index, prediction): the class whose SVM gives the largest margin."""
    corpus = ReviewCorpus(spark, tables_dir)
    model = _fitted(corpus, LinearFit("svm", reg))
    return M.predict_svm(_heldout(corpus), model, "prediction").select(
        "review_id", "label_index", "prediction"
    )
