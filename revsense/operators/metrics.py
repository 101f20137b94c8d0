"""Classification metrics from one confusion aggregation.

For each true class c (an unknown label, -1, is a class of its own and is
always wrong): w(c) = actual/N, P(c) = tp/predicted (0 if never predicted),
R(c) = tp/actual and F1(c) = 2 tp / (actual + predicted).  Precision, recall
and F1 are w-weighted sums; weighted recall equals accuracy.

All models are measured in a single ``groupBy(model, label, prediction)``
over the stacked predictions; everything after it works on a table of at
most models x classes x classes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stack_predictions(df: DataFrame, label_col: str, pred_cols: dict) -> DataFrame:
    """(model, label, prediction) rows, one per input row and model."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("model"), F.col(c).cast("int").alias("prediction"))
            for name, c in pred_cols.items()
        ]
    )
    return df.select(F.col(label_col).cast("int").alias("label"), F.inline(pairs))


def confusion(stacked: DataFrame) -> DataFrame:
    """(model, label, prediction, rows)."""
    return stacked.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def per_class(cells: DataFrame) -> DataFrame:
    """(model, label_index, actual, predicted, tp, weight, precision, recall, f1) per true class.

    ``cells`` is read once: each cell adds to its true class and to the class predicted.
    """
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(
        F.col("label").alias("label_index"), F.col("rows").alias("actual"), zero.alias("predicted"),
        F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(zero).alias("tp"),
    )
    as_predicted = F.struct(
        F.col("prediction").alias("label_index"), zero.alias("actual"),
        F.when(F.col("prediction").isNotNull(), F.col("rows")).otherwise(zero).alias("predicted"), zero.alias("tp"),
    )
    classes = (
        cells.select("model", F.inline(F.array(as_true, as_predicted)))
        .groupBy("model", "label_index")
        .agg(*[F.sum(c).alias(c) for c in ("actual", "predicted", "tp")])
        .where(F.col("actual") > 0)
    )
    # One row a class reaches this window.
    t = classes.withColumn("n", F.sum("actual").over(Window.partitionBy("model")))
    return t.select(
        "model",
        "label_index",
        "actual",
        "predicted",
        "tp",
        (F.col("actual") / F.col("n")).alias("weight"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0)).cast("double").alias("precision"),
        (F.col("tp") / F.col("actual")).alias("recall"),
        F.coalesce(
            F.try_divide(2 * F.col("tp"), F.col("actual") + F.col("predicted")), F.lit(0.0)
        ).cast("double").alias("f1"),
    )


def summary(classes: DataFrame) -> DataFrame:
    """(model, rows, accuracy, precision, recall, f1) from per-class rows."""
    return classes.groupBy("model").agg(
        F.sum("actual").cast("bigint").alias("rows"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        F.sum(F.col("weight") * F.col("precision")).alias("precision"),
        F.sum(F.col("weight") * F.col("recall")).alias("recall"),
        F.sum(F.col("weight") * F.col("f1")).alias("f1"),
    )


def compare_models(df: DataFrame, label_col: str, pred_cols: dict, digits: int | None = 6) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 for every prediction column; null metrics without rows."""
    names = df.sparkSession.createDataFrame([(name,) for name in pred_cols], "model string")
    found = summary(per_class(confusion(stack_predictions(df, label_col, pred_cols))))
    out = names.join(found, "model", "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("bigint")))
    if digits is not None:
        out = out.select(
            "model",
            "rows",
            *[F.round(c, digits).alias(c) for c in ("accuracy", "precision", "recall", "f1")],
        )
    return out


def weighted_f1_scores(df: DataFrame, label_col: str, pred_cols: dict) -> dict[str, float]:
    """Weighted F1 (the tuning metric) of several prediction columns in one pass; 0 for no rows."""
    rows = summary(per_class(confusion(stack_predictions(df, label_col, pred_cols)))).collect()
    return dict.fromkeys(pred_cols, 0.0) | {r["model"]: float(r["f1"] or 0.0) for r in rows}
