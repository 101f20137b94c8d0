"""Multiclass checks on the shared documents table: language by naive Bayes or one-vs-rest SVM.

One text field, the language code as an exact-string label, the keyed 80/20
split on ``doc_id``; dictionary, vocabulary and IDF are fitted on the
training side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.config import TrainConfig
from revsense.functions.keys import split_side
from revsense.functions.labels import decode_label, encode_label
from revsense.operators import features as feat
from revsense.operators import models as M
from revsense.operators.linear_fits import LinearFit, fit_linear
from revsense.operators.labels import dictionary_labels, label_dictionary
from revsense.session import written
from revsense.sources.reviews import stop_word_list
from revsense.sources.tables import read_table

FIELDS = ("text",)


def language_predictions(
    spark: SparkSession, tables_dir: str, model: str = "naive_bayes", config: TrainConfig | None = None
) -> DataFrame:
    """(doc_id, lang, prediction, predicted_lang) for every held-out document."""
    c = config or TrainConfig()
    stop = stop_word_list(read_table(spark, tables_dir, "stop_words"))
    docs = (
        read_table(spark, tables_dir, "documents")
        .where(F.col("lang").isNotNull())
        .select("doc_id", "text", "lang")
        .withColumn("side", split_side("doc_id", c.seed, c.train_percent))
    )
    prepared = written(feat.prepare_batch(docs, "doc_id", FIELDS, stop, c.token_pattern, c.stem).drop("text"), "documents")
    train = prepared.where(F.col("side") == "train")
    labels = dictionary_labels(label_dictionary(train, "lang"))
    vocab = feat.fit_vocabulary(feat.long_terms(train, "doc_id", FIELDS), "doc_id", FIELDS, c.vocab_size, c.min_df)
    vectors = feat.vector_model(vocab).transform(prepared).withColumn(
        "label_index", encode_label("lang", labels)
    )
    frame = vectors.where(F.col("side") == "train").select(
        "features", F.col("label_index").cast("double").alias("label")
    )
    frame = written(frame, "training_frame")
    held = vectors.where(F.col("side") == "heldout")
    if model == "naive_bayes":
        fitted = M.fit_naive_bayes(frame, len(labels), c.nb_smoothing)
        scored = M.predict_naive_bayes(held, fitted, "prediction")
    elif model == "one_vs_rest":
        fitted = fit_linear(frame, LinearFit("svm", 0.01), len(labels), c.max_iter)
        scored = M.predict_svm(held, fitted, "prediction")
    else:
        raise ValueError(f"unknown model {model!r}")
    return scored.select(
        "doc_id", "lang", "prediction", decode_label("prediction", labels).alias("predicted_lang")
    )


def language_one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out language predictions of one linear SVM per language (largest margin wins)."""
    return language_predictions(spark, tables_dir, "one_vs_rest")
