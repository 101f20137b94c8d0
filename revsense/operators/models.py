"""Classifiers: naive Bayes, logistic regression, linear SVM and one-vs-rest.

Fitting uses MLlib's distributed solvers.  Prediction is written so that it
also runs on streaming frames: one-vs-rest applies each per-class
``LinearSVCModel`` and takes the largest margin with a JVM array expression,
because ``OneVsRestModel.transform`` does not accept streams.
"""

from __future__ import annotations

import sys
import uuid

import numpy as np
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

ROW_WEIGHT = "row_weight"


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes on non-negative TF-IDF weights.

    prior(c) = ln((n(c) + a) / (N + K a)); theta(c, f) = ln((S(c, f) + a) / (sum_f S(c, f) + V a)).
    """
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", featuresCol="features", labelCol="label")


def with_every_class(rows: DataFrame, classes: int) -> DataFrame:
    """Training rows of naive Bayes that hold each of ``classes`` classes.

    The solver numbers the classes it meets, so a class without rows would
    shift the indices after it.  Each class gets one more row without features
    whose weight is too small to change any sum.
    """
    width = rows.select("features").first()["features"].size
    extra = rows.sparkSession.createDataFrame(
        [(Vectors.sparse(width, {}), float(c), sys.float_info.min) for c in range(classes)],
        StructType([
            StructField("features", VectorUDT()), StructField("label", DoubleType()), StructField(ROW_WEIGHT, DoubleType())
        ]),
    )
    return rows.select("features", "label", F.lit(1.0).alias(ROW_WEIGHT)).unionByName(extra)


def fit_naive_bayes(rows: DataFrame, classes: int, smoothing: float = 1.0) -> NaiveBayesModel:
    """Naive Bayes over ``classes`` classes, those without training rows included."""
    return naive_bayes(smoothing).setWeightCol(ROW_WEIGHT).fit(with_every_class(rows, classes))


def naive_bayes_of_folds(
    rows: DataFrame, folds: int, classes: int, smoothings=(1.0,), fold_col: str = "fold"
) -> dict[tuple[int, int | None], NaiveBayesModel]:
    """Naive Bayes without each fold, and on all rows (fold None), for every smoothing: {(point, fold): model}.

    One aggregation sums the rows of every fold and class; what a model sees is
    the total less its fold.  The driver gets ``folds * classes`` vectors of the
    feature width, which the vocabulary bounds.
    """
    summary = Summarizer.metrics("count", "sum").summary(F.col("features")).alias("s")
    found = rows.groupBy(F.col(fold_col).alias("fold"), "label").agg(summary).select("fold", "label", "s.*").collect()
    if not found:
        raise ValueError("no rows to fit on")
    n, sums = np.zeros((folds, classes)), np.zeros((folds, classes, found[0]["sum"].size))
    for r in found:
        n[r["fold"], int(r["label"])] = r["count"]
        sums[r["fold"], int(r["label"])] = r["sum"].toArray()
    out = {}
    for fold in (*range(folds), None):
        seen = [k for k in range(folds) if k != fold]
        rows_of, weight_of = n[seen].sum(0), sums[seen].sum(0)
        for point, a in enumerate(smoothings):
            prior = np.log(rows_of + a) - np.log(rows_of.sum() + classes * a)
            theta = np.log(weight_of + a) - np.log(weight_of.sum(1, keepdims=True) + weight_of.shape[1] * a)
            out[point, fold] = _naive_bayes_model(rows.sparkSession, prior, theta)
    return out


def _naive_bayes_model(spark: SparkSession, prior: np.ndarray, theta: np.ndarray) -> NaiveBayesModel:
    """An MLlib multinomial model with the given log parameters."""
    sc = spark.sparkContext
    parameters = (Vectors.dense(prior), Matrices.dense(*theta.shape, theta.ravel("F")), Matrices.dense(0, 0, []))
    made = sc._jvm.org.apache.spark.ml.classification.NaiveBayesModel(
        f"NaiveBayes_{uuid.uuid4().hex[:12]}", *(_py2java(sc, p) for p in parameters)
    )
    return NaiveBayesModel(made)


def logistic(reg: float = 0.01, enet: float = 0.0, max_iter: int = 100) -> LogisticRegression:
    """Elastic-net logistic regression; intercept, standardisation, tolerance 1e-6."""
    return LogisticRegression(
        regParam=reg,
        elasticNetParam=enet,
        maxIter=max_iter,
        tol=1e-6,
        threshold=0.5,
        standardization=True,
        fitIntercept=True,
        featuresCol="features",
        labelCol="label",
    )


def linear_svm(reg: float = 0.01, max_iter: int = 100) -> LinearSVC:
    """Binary hinge-loss classifier with an L2 penalty; intercept, standardisation."""
    return LinearSVC(
        regParam=reg,
        maxIter=max_iter,
        tol=1e-6,
        threshold=0.0,
        standardization=True,
        fitIntercept=True,
        featuresCol="features",
        labelCol="label",
    )


def one_vs_rest(reg: float = 0.01, max_iter: int = 100, parallelism: int = 4) -> OneVsRest:
    """One binary linear SVM per class against all others."""
    return OneVsRest(
        classifier=linear_svm(reg, max_iter), parallelism=parallelism, featuresCol="features", labelCol="label"
    )


def predict_naive_bayes(df: DataFrame, model: NaiveBayesModel, out: str, score_col: str | None = None) -> DataFrame:
    """Add the class with the largest score (ties to the lowest index) and optionally that score."""
    raw = f"__{out}_raw"
    m = model.copy()
    m.setFeaturesCol("features").setPredictionCol(f"__{out}_pred").setRawPredictionCol(raw).setProbabilityCol(
        f"__{out}_prob"
    )
    t = m.transform(df).withColumn(out, F.col(f"__{out}_pred").cast("int"))
    if score_col:
        t = t.withColumn(score_col, F.array_max(vector_to_array(F.col(raw))))
    return t.drop(f"__{out}_pred", raw, f"__{out}_prob")


def predict_logistic(df: DataFrame, model: LogisticRegressionModel, out: str) -> DataFrame:
    m = model.copy()
    m.setFeaturesCol("features").setPredictionCol(f"__{out}_pred").setRawPredictionCol(
        f"__{out}_raw"
    ).setProbabilityCol(f"__{out}_prob")
    return (
        m.transform(df)
        .withColumn(out, F.col(f"__{out}_pred").cast("int"))
        .drop(f"__{out}_pred", f"__{out}_raw", f"__{out}_prob")
    )


def predict_linear_svm(df: DataFrame, model: LinearSVCModel, out: str, margin_col: str | None = None) -> DataFrame:
    m = model.copy()
    m.setFeaturesCol("features").setPredictionCol(f"__{out}_pred").setRawPredictionCol(f"__{out}_raw")
    t = m.transform(df).withColumn(out, F.col(f"__{out}_pred").cast("int"))
    if margin_col:
        t = t.withColumn(margin_col, vector_to_array(F.col(f"__{out}_raw"))[1])
    return t.drop(f"__{out}_pred", f"__{out}_raw")


def predict_one_vs_rest(df: DataFrame, model: OneVsRestModel, out: str) -> DataFrame:
    """Class whose binary model gives the largest margin, ties to the lowest index.

    Works for any number of classes and on streaming frames.
    """
    margins = []
    t = df
    for i, sub in enumerate(model.models):
        raw = f"__{out}_raw{i}"
        m = sub.copy()
        m.setFeaturesCol("features").setPredictionCol(f"__{out}_p{i}").setRawPredictionCol(raw)
        t = m.transform(t).drop(f"__{out}_p{i}")
        margins.append(vector_to_array(F.col(raw))[1])
    arr = F.array(*margins)
    t = t.withColumn(out, (F.array_position(arr, F.array_max(arr)) - 1).cast("int"))
    return t.drop(*[f"__{out}_raw{i}" for i in range(len(model.models))])


def predict_svm(df: DataFrame, model: LinearSVCModel | OneVsRestModel, out: str) -> DataFrame:
    """Class by the SVMs of a bundle: one model for two classes, one for each class beyond that."""
    predict = predict_linear_svm if isinstance(model, LinearSVCModel) else predict_one_vs_rest
    return predict(df, model, out)


def naive_bayes_parameters(spark: SparkSession, model: NaiveBayesModel) -> DataFrame:
    """(label_index, feature_index, prior, theta) for every class and feature.

    The model holds K x V numbers, bounded by the vocabulary cap.
    """
    import pandas as pd

    pi = model.pi.toArray()
    theta = model.theta.toArray()
    k, v = theta.shape
    pdf = pd.DataFrame(
        {
            "label_index": np.repeat(np.arange(k, dtype="int32"), v),
            "feature_index": np.tile(np.arange(v, dtype="int32"), k),
            "prior": np.repeat(pi, v),
            "theta": theta.reshape(-1),
        }
    )
    return spark.createDataFrame(pdf, "label_index int, feature_index int, prior double, theta double")
