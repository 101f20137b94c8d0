"""Jobs that tell when the models need retraining.

* ``model_drift_by_week``: voted labels of live requests against the label shares trained on;
* ``vocabulary_shift``: terms of live requests that the fitted vocabulary lacks;
* ``backtest_by_quarter``: how well a model of the past classifies the next quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.functions.dates import utc_date
from revsense.functions.labels import encode_label
from revsense.operators import features as feat
from revsense.operators import metrics
from revsense.operators import models as M
from revsense.operators.labels import dictionary_labels, label_dictionary
from revsense.plans import reference_sql as ref
from revsense.plans.corpus import ReviewCorpus
from revsense.plans.scoring import label_names_of, score_requests
from revsense.plans.training import bundle_for
from revsense.session import written
from revsense.sources.requests import first_arrivals
from revsense.sources.reviews import bounded_collect, is_accepted_train_row
from revsense.sources.tables import read_table


def model_drift_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of sending (from Monday, UTC) and label: its share of the votes against its training share.

    Every label of the dictionary has a row in every week with a request.
    """
    requests = read_table(spark, tables_dir, "score_requests")
    votes = score_requests(requests, bundle_for(spark, tables_dir), label_names_of(spark, tables_dir))
    sent = first_arrivals(requests).select("request_id", F.trunc(utc_date("sent_at"), "week").alias("week_start"))
    weekly = sent.join(votes, "request_id").groupBy("week_start", "label").agg(F.count("*").alias("votes"))
    trained = bounded_collect(ReviewCorpus(spark, tables_dir).dictionary().select("label", "rows"), "label dictionary")
    total = sum(r["rows"] for r in trained)
    labels = F.array(
        *[F.struct(F.lit(r["label"]).alias("label"), F.lit(r["rows"] / total).alias("train_share")) for r in trained]
    )
    weeks = weekly.groupBy("week_start").agg(F.sum("votes").alias("requests"))
    share = F.col("votes") / F.col("requests")
    return (
        weeks.select("week_start", "requests", F.inline(labels))
        .join(weekly, ["week_start", "label"], "left")
        .withColumn("votes", F.coalesce("votes", F.lit(0).cast("bigint")))
        .select(
            "week_start", "label", "votes", "requests", share.alias("share"), "train_share",
            (share - F.col("train_share")).alias("drift"),
        )
    )


def vocabulary_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field, the terms of score requests missing from its vocabulary, ranked by their count."""
    corpus = ReviewCorpus(spark, tables_dir)
    requests = first_arrivals(read_table(spark, tables_dir, "score_requests")).select("request_id", *corpus.fields)
    prepared = feat.prepare_with(corpus.preparation, requests, "request_id", corpus.fields, corpus.config.stem)
    occurrences = feat.term_occurrences(feat.long_terms(prepared, "request_id", corpus.fields), "request_id")
    terms = occurrences.groupBy("field", "term").agg(F.sum("count").alias("count"), F.count("*").alias("requests"))
    terms = written(terms, "request_terms")
    totals = terms.groupBy("field").agg(F.sum("count").alias("total"))
    known = corpus.vocabulary().terms.select("field", "term")
    missing = terms.join(F.broadcast(known), ["field", "term"], "left_anti")
    # Equal counts share a rank, so the window runs over the distinct counts, not over the terms.
    sizes = missing.groupBy("field", "count").agg(F.count("*").alias("terms"))
    larger = Window.partitionBy("field").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("field", "count", (F.coalesce(F.sum("terms").over(larger), F.lit(0)) + 1).alias("rank"))
    return missing.join(ranks, ["field", "count"]).join(F.broadcast(totals), "field").select(
        "field", "term", "count", "requests", (F.col("count") / F.col("total")).alias("share"), "rank"
    )


def backtest_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC quarter: naive Bayes fitted on the reviews loaded before it, measured on the reviews posted in it.

    Quarters without training or test rows have no row.  The loop runs once a
    quarter; each pass is a distributed fit.
    """
    corpus = ReviewCorpus(spark, tables_dir)
    c = corpus.config
    dates = ("label", "quarter", "known_from")
    reviews = corpus.select_reviews(is_accepted_train_row(corpus.valid_labels)).select(
        "review_id", "label", *corpus.fields,
        F.trunc(utc_date("posted_at"), "quarter").alias("quarter"),
        F.greatest(utc_date("posted_at"), utc_date("loaded_at")).alias("known_from"),
    )
    prepared = feat.prepare_with(corpus.preparation, reviews, "review_id", corpus.fields, c.stem, dates)
    prepared = written(prepared, "prepared_reviews")
    found = []
    for (start,) in sorted(prepared.select("quarter").distinct().collect()):
        train = prepared.where(F.col("known_from") < F.lit(start))
        labels = dictionary_labels(label_dictionary(train, "label"))
        if not labels:
            continue
        test = prepared.where(F.col("quarter") == F.lit(start)).withColumn("label_index", encode_label("label", labels))
        vocab = feat.fit_vocabulary(
            feat.long_terms(train, "review_id", corpus.fields), "review_id", corpus.fields, c.vocab_size, c.min_df
        )
        if vocab.width():
            vectors = feat.vector_model(vocab)
            rows = vectors.transform(train).select("features", encode_label("label", labels).cast("double").alias("label"))
            model = M.fit_naive_bayes(rows, len(labels), c.nb_smoothing)
            scored = M.predict_naive_bayes(vectors.transform(test), model, "prediction")
        else:
            # Without terms only the priors speak: the most frequent label, which has index 0.
            scored = test.withColumn("prediction", F.lit(0))
        report = metrics.compare_models(scored, "label_index", {"naive_bayes": "prediction"}, digits=None).first()
        found.append((start, vocab.rows, report["rows"], report["accuracy"], report["f1"]))
    return spark.createDataFrame(
        found, "quarter_start date, train_rows bigint, test_rows bigint, accuracy double, f1 double"
    )


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
_FIELDS = ("title", "review")
VOCABULARY_SHIFT_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews),
src AS (SELECT 'r' || review_id AS id, title, review FROM r
        UNION ALL
        SELECT 'q' || request_id, arg_min_null(title, received_at), arg_min_null(review, received_at)
        FROM score_requests GROUP BY request_id),
{ref.prepared('src', 'id', _FIELDS)},
acc_ids AS (SELECT 'r' || review_id AS id FROM r
            WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names)),
{ref.vocabulary('acc_ids', 'id')},
live AS (SELECT id, field, unnest(terms) AS term FROM tm WHERE id LIKE 'q%'),
totals AS (SELECT field, count(*) AS total FROM live GROUP BY field),
missing AS (SELECT field, term, count(*) AS n, count(DISTINCT id) AS requests
            FROM live ANTI JOIN vocab USING (field, term) GROUP BY field, term)
SELECT field, term, n AS "count", requests, n / total AS share,
       rank() OVER (PARTITION BY field ORDER BY n DESC) AS "rank"
FROM missing JOIN totals USING (field)
"""
