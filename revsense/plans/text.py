"""Text preparation jobs: tokens, stop words, stems, terms and corpus sizing.

Every job applies the same preparation that training and scoring use
(``operators.features.preparation``).  Stemming runs in place on each token
array (no shuffle); the stem table computes each distinct token's stem once
from a map-side-combined ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.config import TEXT_FIELDS
from revsense.functions.porter import stem_word_sql
from revsense.operators import features as feat
from revsense.plans import reference_sql as ref
from revsense.plans.corpus import ReviewCorpus
from revsense.sources.requests import first_arrivals
from revsense.sources.reviews import stop_word_list
from revsense.sources.tables import read_table

# Sketch sizes: HLL with 2^14 buckets has a relative standard error of about
# 0.8%; a frequent-items sketch tracking 100,000 items bounds every count's
# error by a few parts in 100,000 of all terms.
HLL_LG_K = 14
TOP_K_TRACKED = 100_000


def _per_field(df: DataFrame, id_col: str, col_of, out: str, fields=TEXT_FIELDS) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(col_of(f)).alias(out)) for f in fields])
    return df.select(id_col, F.inline(pairs))


def _prepared(spark: SparkSession, tables_dir: str, stem: bool = True) -> DataFrame:
    """Prepared reviews for a single pass (stems only when asked for)."""
    corpus = ReviewCorpus(spark, tables_dir)
    rows = corpus.reviews.select("review_id", "file_name", *corpus.fields)
    c = corpus.config
    return feat.prepare_batch(rows, "review_id", corpus.fields, corpus.stop_words, c.token_pattern, stem and c.stem)


def tokenize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, field, tokens): lower-cased word tokens, order and repeats kept."""
    return _per_field(_prepared(spark, tables_dir, stem=False), "review_id", feat.tokens_col, "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, field, tokens) with stop words removed, order and repeats kept."""
    return _per_field(_prepared(spark, tables_dir, stem=False), "review_id", feat.kept_col, "tokens")


def stem_review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, field, stems): every kept token replaced by its Porter stem in place."""
    return _per_field(_prepared(spark, tables_dir), "review_id", feat.terms_col, "stems")


def stem_token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, stem) for every distinct kept token of the labelled reviews, each stemmed once."""
    corpus = ReviewCorpus(spark, tables_dir)
    prep = feat.preparation(corpus.fields, corpus.stop_words, corpus.config.token_pattern, stem=False)
    kept = prep.transform(corpus.reviews.select("review_id", *corpus.fields))
    tokens = kept.select(
        F.explode(F.flatten(F.array(*[F.col(feat.kept_col(f)) for f in corpus.fields]))).alias("token")
    ).distinct()
    return tokens.select("token", F.expr(stem_word_sql("token")).alias("stem"))


def preprocess_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, id, field, terms) for labelled reviews and score requests with one preparation."""
    corpus = ReviewCorpus(spark, tables_dir)
    labelled = _per_field(corpus.prepared, "review_id", feat.terms_col, "terms").select(
        F.lit("labelled_reviews").alias("source"), F.col("review_id").alias("id"), "field", "terms"
    )
    requests = first_arrivals(read_table(spark, tables_dir, "score_requests"))
    prepared = feat.prepare_with(
        corpus.preparation, requests.select("request_id", *corpus.fields), "request_id", corpus.fields, corpus.config.stem
    )
    scored = _per_field(prepared, "request_id", feat.terms_col, "terms").select(
        F.lit("score_requests").alias("source"), F.col("request_id").alias("id"), "field", "terms"
    )
    return labelled.unionByName(scored)


def corpus_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and field: rows, tokens, distinct tokens, kept tokens, distinct terms, terms in 2+ rows, empty rows."""
    prepared = _prepared(spark, tables_dir)
    fields = TEXT_FIELDS
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(feat.tokens_col(f)).alias("tokens"),
                F.col(feat.kept_col(f)).alias("kept"),
                F.col(feat.terms_col(f)).alias("terms"),
            )
            for f in fields
        ]
    )
    long = prepared.select("review_id", "file_name", F.inline(pairs))
    sizes = long.groupBy("file_name", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size("tokens")).alias("tokens"),
        F.sum(F.size("kept")).alias("kept_tokens"),
        F.sum((F.size("terms") == 0).cast("int")).alias("empty_rows"),
    )
    distinct_tokens = (
        long.select("file_name", "field", F.explode("tokens").alias("t"))
        .distinct()
        .groupBy("file_name", "field")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"))
    )
    term_rows = (
        long.select("file_name", "field", F.explode(F.array_distinct("terms")).alias("t"))
        .groupBy("file_name", "field", "t")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name", "field")
        .agg(
            F.count(F.lit(1)).alias("distinct_terms"),
            F.sum((F.col("n") >= 2).cast("int")).alias("terms_in_2_rows"),
        )
    )
    out = sizes.join(distinct_tokens, ["file_name", "field"], "left").join(term_rows, ["file_name", "field"], "left")
    return out.select(
        "file_name",
        "field",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "tokens", "distinct_tokens", "kept_tokens", "distinct_terms", "terms_in_2_rows", "empty_rows")
        ],
    )


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct terms per field over all labelled rows, from mergeable HLL sketches.

    Copies add no new terms, so the raw table is read without de-duplication;
    kept tokens are stemmed in place, exploded and sketched per field in one aggregation.
    """
    stop = stop_word_list(read_table(spark, tables_dir, "stop_words"))
    raw = read_table(spark, tables_dir, "labelled_reviews").select("review_id", *TEXT_FIELDS)
    kept = feat.preparation(TEXT_FIELDS, stop, stem=False).transform(raw)
    terms = feat.long_terms(feat.with_batch_stems(kept, "review_id", TEXT_FIELDS), "review_id", TEXT_FIELDS)
    sketches = terms.select("field", F.explode("terms").alias("stem")).groupBy("field").agg(
        F.hll_sketch_agg("stem", HLL_LG_K).alias("sketch")
    )
    return sketches.select("field", F.hll_sketch_estimate("sketch").cast("bigint").alias("estimated_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent review-body terms: one pass that stems each word in place and keeps only a sketch."""
    body = _prepared(spark, tables_dir).select(F.explode(feat.terms_col("review")).alias("term"))
    top = body.agg(F.expr(f"approx_top_k(term, {2 * k}, {TOP_K_TRACKED})").alias("top"))
    items = top.select(F.inline("top")).toDF("term", "estimated_count")
    ranked = items.select(
        "term",
        F.col("estimated_count").cast("bigint").alias("estimated_count"),
        # At most 2k sketch items reach this window.
        F.row_number().over(Window.orderBy(F.desc("estimated_count"), F.asc("term"))).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
TOKENIZE_REVIEW_TEXT_SQL = """
WITH r AS (SELECT DISTINCT review_id, title, review FROM labelled_reviews)
SELECT review_id, 'title' AS field, regexp_extract_all(lower(coalesce(title, '')), '[a-z0-9_]+') AS tokens FROM r
UNION ALL
SELECT review_id, 'review' AS field, regexp_extract_all(lower(coalesce(review, '')), '[a-z0-9_]+') AS tokens FROM r
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH t AS ({TOKENIZE_REVIEW_TEXT_SQL}),
s AS (SELECT list(lower(word)) AS words FROM stop_words)
SELECT review_id, field, list_filter(tokens, lambda x: NOT list_contains(s.words, x)) AS tokens
FROM t, s
"""

_R = "r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews)"

STEM_TOKEN_VOCABULARY_SQL = f"""
WITH {_R}, {ref.prepared('r', 'review_id', TEXT_FIELDS)}
SELECT token, {ref.stem_word('token')} AS stem FROM (SELECT DISTINCT unnest(k) AS token FROM kp)
"""

STEM_REVIEW_TOKENS_SQL = f"""
WITH {_R}, {ref.prepared('r', 'review_id', TEXT_FIELDS)}
SELECT review_id, field, terms AS stems FROM tm
"""

# Arrival order of request copies as Spark orders it: received_at, then the payload with nulls first.
_ARRIVAL = (
    "(received_at, sent_at IS NOT NULL, sent_at, channel IS NOT NULL, channel, product_id IS NOT NULL, "
    "product_id, title IS NOT NULL, title, review IS NOT NULL, review)"
)

PREPROCESS_REVIEWS_SQL = f"""
WITH {_R},
src AS (SELECT 'labelled_reviews' AS source, review_id AS id, title, review FROM r
        UNION ALL
        SELECT 'score_requests' AS source, request_id AS id,
               arg_min_null(title, {_ARRIVAL}) AS title,
               arg_min_null(review, {_ARRIVAL}) AS review
        FROM score_requests GROUP BY request_id),
{ref.prepared('src', 'id', TEXT_FIELDS, extra=('source',))}
SELECT source, id, field, terms FROM tm
"""

CORPUS_TOKEN_STATS_SQL = f"""
WITH {_R}, {ref.prepared('r', 'review_id', TEXT_FIELDS, extra=('file_name',))},
base AS (SELECT file_name, field, count(*) AS n, sum(len(tokens)) AS tokens, sum(len(k)) AS kept_tokens,
                count(*) FILTER (WHERE len(terms) = 0) AS empty_rows FROM tm GROUP BY ALL),
dt AS (SELECT file_name, field, count(DISTINCT t) AS distinct_tokens
       FROM (SELECT file_name, field, unnest(tokens) AS t FROM tm) GROUP BY ALL),
tr AS (SELECT file_name, field, count(*) AS distinct_terms, count(*) FILTER (WHERE n >= 2) AS terms_in_2_rows
       FROM (SELECT file_name, field, t, count(*) AS n
             FROM (SELECT file_name, field, review_id, unnest(list_distinct(terms)) AS t FROM tm) GROUP BY ALL)
       GROUP BY ALL)
SELECT b.file_name, b.field, b.n AS "rows", b.tokens, coalesce(dt.distinct_tokens, 0) AS distinct_tokens,
       b.kept_tokens, coalesce(tr.distinct_terms, 0) AS distinct_terms,
       coalesce(tr.terms_in_2_rows, 0) AS terms_in_2_rows, b.empty_rows
FROM base b LEFT JOIN dt USING (file_name, field) LEFT JOIN tr USING (file_name, field)
"""
