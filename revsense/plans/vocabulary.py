"""Vocabulary, term counts, IDF, TF-IDF and the assembled feature space.

All are fitted on the accepted train rows (every one, as in the original
job) and applied to every review of both files.  Results are long tables
(one row per review, field and term) so they can be joined and checked
directly; the same numbers feed the sparse ``features`` vectors the
classifiers train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import encode_label
from revsense.operators import features as feat
from revsense.plans import reference_sql as ref
from revsense.plans.corpus import ReviewCorpus


def review_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(field, term, term_index, count, doc_freq) of the fitted vocabulary."""
    return ReviewCorpus(spark, tables_dir).vocabulary().terms


def term_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(field, term_index, term, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1))."""
    return feat.with_idf(ReviewCorpus(spark, tables_dir).vocabulary())


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, field, term_index, count) for every review and vocabulary term it holds."""
    corpus = ReviewCorpus(spark, tables_dir)
    return feat.term_counts(corpus.terms(), "review_id", corpus.vocabulary()).select(
        "review_id", "field", "term_index", F.col("count").cast("bigint")
    )


def _weights(corpus: ReviewCorpus, keep=()) -> DataFrame:
    vocab = corpus.vocabulary()
    return feat.tfidf(feat.term_counts(corpus.terms(), "review_id", vocab, keep), vocab)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, field, term_index, weight) with weight = count * idf."""
    return _weights(ReviewCorpus(spark, tables_dir)).select("review_id", "field", "term_index", "weight")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, file_name, label_index, feature_index, value): title then review weights.

    Review terms start at the title vocabulary size; the label index comes from
    the fitted dictionary (-1 for null or unseen labels).
    """
    corpus = ReviewCorpus(spark, tables_dir)
    vocab = corpus.vocabulary()
    labels = corpus.labels()
    return _weights(corpus, keep=("file_name", "label")).select(
        "review_id", "file_name", encode_label("label", labels).alias("label_index"),
        feat.feature_index(vocab).alias("feature_index"), F.col("weight").alias("value"),
    )


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and field: terms, terms known to the vocabulary, unknown share, rows without a known term."""
    corpus = ReviewCorpus(spark, tables_dir)
    counted = feat.count_vectors(corpus.terms(), corpus.vocabulary())
    known = F.aggregate("counts.values", F.lit(0.0), lambda total, n: total + n).cast("bigint")
    rows = counted.select("file_name", "field", F.size("terms").alias("terms"), known.alias("known_terms"))
    agg = rows.groupBy("file_name", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("terms").alias("terms"),
        F.sum("known_terms").alias("known_terms"),
        F.count_if(F.col("known_terms") == 0).alias("empty_rows"),
    )
    return agg.select(
        "file_name",
        "field",
        F.col("rows").cast("bigint"),
        F.col("terms").cast("bigint"),
        F.col("known_terms").cast("bigint"),
        F.when(F.col("terms") > 0, 1 - F.col("known_terms") / F.col("terms")).alias("unknown_share"),
        F.col("empty_rows").cast("bigint"),
    )


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
_FIELDS = ("title", "review")
_BASE = f"""
WITH r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews),
{ref.prepared('r', 'review_id', _FIELDS, extra=('file_name', 'label'))},
acc AS (SELECT review_id, label FROM r
        WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names)),
acc_ids AS (SELECT review_id FROM acc),
{ref.vocabulary('acc_ids', 'review_id')},
{ref.features('review_id', _FIELDS)},
{ref.dictionary('acc')}
"""

REVIEW_VOCABULARY_SQL = _BASE + 'SELECT field, term, term_index, cnt AS "count", doc_freq FROM vocab'
TERM_IDF_SQL = _BASE + "SELECT field, term_index, term, doc_freq, idf FROM idf"
TERM_COUNTS_SQL = _BASE + 'SELECT review_id, field, term_index, c AS "count" FROM counts'
TFIDF_WEIGHTS_SQL = _BASE + "SELECT review_id, field, term_index, weight FROM weights"
ASSEMBLE_FEATURES_SQL = _BASE + """
SELECT f.review_id, r.file_name, coalesce(d.label_index, -1) AS label_index, f.feature_index, f.value
FROM feats f JOIN r USING (review_id) LEFT JOIN dict d ON d.label = r.label
"""
VOCABULARY_COVERAGE_SQL = _BASE + """,
known AS (SELECT review_id, field, sum(c) AS known FROM counts GROUP BY ALL),
per_row AS (SELECT tm.file_name, tm.field, len(tm.terms) AS terms, coalesce(k.known, 0) AS known
            FROM tm LEFT JOIN known k USING (review_id, field))
SELECT file_name, field, count(*) AS "rows", sum(terms) AS terms, sum(known) AS known_terms,
       CASE WHEN sum(terms) > 0 THEN 1 - sum(known) / sum(terms) END AS unknown_share,
       count(*) FILTER (WHERE known = 0) AS empty_rows
FROM per_row GROUP BY ALL
"""
