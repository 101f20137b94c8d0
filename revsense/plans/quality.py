"""Cleaning and data-quality jobs over the labelled reviews.

Text groups (reposts, conflicting labels, leakage) are found by aggregating
on the normalised text and joining the per-text summary back; no job uses a
window over a text key, so a text shared by a huge number of reviews is
aggregated map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.dates import utc_date
from revsense.functions.text import clean_text, is_blank, normalized_text
from revsense.plans.corpus import ReviewCorpus
from revsense.session import fresh_path
from revsense.sources.reviews import (
    has_valid_label,
    label_names_map,
    load_reviews,
    with_status,
)
from revsense.sources.tables import read_table


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review_id with title and review as stored, null read as ''."""
    reviews = load_reviews(spark, tables_dir)
    return reviews.select("review_id", clean_text("title").alias("title"), clean_text("review").alias("review"))


def write_status_tables(df: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write accepted and quarantined rows to two Parquet tables under ``out_dir``."""
    accepted, quarantined = f"{out_dir}/accepted", f"{out_dir}/quarantined"
    df.where(F.col("status") == "accepted").write.mode("errorifexists").parquet(accepted)
    df.where(F.col("status") == "quarantined").write.mode("errorifexists").parquet(quarantined)
    return accepted, quarantined


def load_labelled_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema-checked load, one row per review_id, split into accepted and quarantined tables.

    The returned frame reads both written tables back.
    """
    names = label_names_map(read_table(spark, tables_dir, "label_names"))
    reviews = with_status(load_reviews(spark, tables_dir), sorted(names))
    cols = ["review_id", "file_name", "label", "title", "review", "status", "reason"]
    accepted, quarantined = write_status_tables(reviews.select(*cols), fresh_path(spark, "labelled_reviews"))
    return spark.read.parquet(accepted).unionByName(spark.read.parquet(quarantined))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of each raw label (null its own group) per file."""
    reviews = load_reviews(spark, tables_dir)
    counts = reviews.groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("file_name").agg(F.sum("rows").alias("total"))
    return counts.join(F.broadcast(totals), "file_name").select(
        "file_name", "label", "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def _reposted(reviews: DataFrame) -> DataFrame:
    """Per file: reviews whose normalised text at least two review ids hold.

    Texts are counted by hash and file first, so a text that very many reviews
    share is one row per file from there on, and no text is shuffled or joined.
    """
    texts = reviews.select("file_name", F.sha2(normalized_text("review"), 256).alias("text")).where("text is not null")
    counts = texts.groupBy("text", "file_name").agg(F.count(F.lit(1)).alias("ids"))
    shared = counts.groupBy("text").agg(F.collect_list(F.struct("file_name", "ids")).alias("files"), F.sum("ids").alias("all_ids"))
    return shared.where("all_ids >= 2").select(F.inline("files")).groupBy("file_name").agg(F.sum("ids").alias("reposted"))


def review_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: repeats, bad labels, missing and blank text, and reposted reviews."""
    raw = read_table(spark, tables_dir, "labelled_reviews")
    names = sorted(label_names_map(read_table(spark, tables_dir, "label_names")))
    reviews = load_reviews(spark, tables_dir)
    per_id = reviews.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("review_ids"),
        F.sum(F.col("label").isNull().cast("int")).alias("null_labels"),
        F.sum((F.col("label").isNotNull() & ~has_valid_label(names)).cast("int")).alias("unknown_labels"),
        F.sum(F.col("title").isNull().cast("int")).alias("null_titles"),
        F.sum(F.col("review").isNull().cast("int")).alias("null_reviews"),
        F.sum((is_blank("title") & is_blank("review")).cast("int")).alias("blank_texts"),
    )
    rows = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(per_id, "file_name").join(_reposted(reviews), "file_name", "left").select(
        "file_name",
        F.col("rows").cast("bigint"),
        F.col("review_ids").cast("bigint"),
        (F.col("rows") - F.col("review_ids")).cast("bigint").alias("repeated_rows"),
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("null_labels", "unknown_labels", "null_titles", "null_reviews", "blank_texts", "reposted")
        ],
    )


def repeated_review_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review bodies posted under more than one review_id, ignoring case and edge space."""
    reviews = load_reviews(spark, tables_dir)
    return (
        reviews.select("review_id", "label", "file_name", normalized_text("review").alias("norm"))
        .where(F.col("norm").isNotNull())
        .groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("review_ids"),
            F.min("review_id").alias("first_review_id"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.array_sort(F.collect_set("file_name")).alias("files"),
        )
        .where(F.col("review_ids") >= 2)
        .select(
            F.col("norm").alias("normalized_review"),
            F.col("review_ids").cast("bigint"),
            "first_review_id",
            "labels",
            "files",
        )
    )


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised review texts carried by rows with at least two distinct valid labels."""
    names = sorted(label_names_map(read_table(spark, tables_dir, "label_names")))
    reviews = load_reviews(spark, tables_dir).where(has_valid_label(names))
    return (
        reviews.select("review_id", "label", normalized_text("review").alias("norm"))
        .where(F.col("norm").isNotNull())
        .groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("review_ids"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.min("review_id").alias("first_review_id"),
        )
        .where(F.size("labels") >= 2)
        .select(
            F.col("norm").alias("normalized_review"),
            F.col("review_ids").cast("bigint"),
            "labels",
            "first_review_id",
        )
    )


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out reviews whose normalised text also appears on the training side.

    Texts meet by their SHA-256, so rows stay small however long or popular a text is.
    """
    corpus = ReviewCorpus(spark, tables_dir)
    sides = corpus.sides.select(
        "review_id", "label", "side", F.sha2(normalized_text("review").cast("binary"), 256).alias("norm")
    ).where(F.col("norm").isNotNull())
    train = (
        sides.where(F.col("side") == "train")
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("train_copies"), F.collect_set("label").alias("train_labels"))
    )
    held = sides.where(F.col("side") == "heldout")
    return held.join(train, "norm").select(
        "review_id",
        F.col("train_copies").cast("bigint"),
        F.array_contains("train_labels", F.col("label")).alias("same_label"),
    )


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
# White space trimmed at both ends: space, tab, LF, CR, VT, FF.
_TRIM = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

CLEAN_REVIEW_TEXT_SQL = """
SELECT DISTINCT review_id, coalesce(title, '') AS title, coalesce(review, '') AS review
FROM labelled_reviews
"""

LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT review_id, file_name, label FROM labelled_reviews),
c AS (SELECT file_name, label, count(*) AS "rows" FROM r GROUP BY file_name, label)
SELECT file_name, label, "rows", "rows" / sum("rows") OVER (PARTITION BY file_name) AS share FROM c
"""

LOAD_LABELLED_REVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews),
s AS (
  SELECT *, CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN label NOT IN (SELECT label FROM label_names) THEN 'unknown_label'
    WHEN coalesce(trim(title, {_TRIM}), '') = '' AND coalesce(trim(review, {_TRIM}), '') = '' THEN 'no_text'
  END AS reason FROM r)
SELECT review_id, file_name, label, title, review,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason
FROM s
"""

REVIEW_QUALITY_REPORT_SQL = f"""
WITH raw AS (SELECT file_name, count(*) AS n FROM labelled_reviews GROUP BY file_name),
r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews),
n AS (SELECT *, nullif(lower(trim(review, {_TRIM})), '') AS norm FROM r),
shared AS (SELECT norm FROM n WHERE norm IS NOT NULL GROUP BY norm HAVING count(*) >= 2),
per AS (
  SELECT file_name, count(*) AS review_ids,
    count(*) FILTER (WHERE label IS NULL) AS null_labels,
    count(*) FILTER (WHERE label IS NOT NULL AND label NOT IN (SELECT label FROM label_names)) AS unknown_labels,
    count(*) FILTER (WHERE title IS NULL) AS null_titles,
    count(*) FILTER (WHERE review IS NULL) AS null_reviews,
    count(*) FILTER (WHERE coalesce(trim(title, {_TRIM}), '') = '' AND coalesce(trim(review, {_TRIM}), '') = '') AS blank_texts,
    count(*) FILTER (WHERE norm IN (SELECT norm FROM shared)) AS reposted
  FROM n GROUP BY file_name)
SELECT per.file_name, raw.n AS "rows", review_ids, raw.n - review_ids AS repeated_rows,
       null_labels, unknown_labels, null_titles, null_reviews, blank_texts, reposted
FROM per JOIN raw USING (file_name)
"""

REPEATED_REVIEW_TEXTS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, file_name, label, review FROM labelled_reviews),
n AS (SELECT *, nullif(lower(trim(review, {_TRIM})), '') AS norm FROM r)
SELECT norm AS normalized_review, count(*) AS review_ids, min(review_id) AS first_review_id,
       list_sort(list_distinct(list(label))) AS labels, list_sort(list_distinct(list(file_name))) AS files
FROM n WHERE norm IS NOT NULL GROUP BY norm HAVING count(*) >= 2
"""

CONFLICTING_LABELS_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, label, review FROM labelled_reviews
           WHERE label IN (SELECT label FROM label_names)),
n AS (SELECT *, nullif(lower(trim(review, {_TRIM})), '') AS norm FROM r)
SELECT norm AS normalized_review, count(*) AS review_ids, list_sort(list_distinct(list(label))) AS labels,
       min(review_id) AS first_review_id
FROM n WHERE norm IS NOT NULL GROUP BY norm HAVING count(DISTINCT label) >= 2
"""

SPLIT_LEAKAGE_SQL = f"""
WITH a AS (SELECT DISTINCT review_id, label, review FROM labelled_reviews
           WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names)),
s AS (SELECT *, CASE WHEN ('0x' || substr(md5('42:' || review_id::VARCHAR), 1, 8))::BIGINT % 100 < 80
                     THEN 'train' ELSE 'heldout' END AS side,
             nullif(lower(trim(review, {_TRIM})), '') AS norm FROM a),
t AS (SELECT norm, count(*) AS train_copies, list(label) AS labels FROM s
      WHERE side = 'train' AND norm IS NOT NULL GROUP BY norm)
SELECT h.review_id, t.train_copies, list_contains(t.labels, h.label) AS same_label
FROM s h JOIN t USING (norm) WHERE h.side = 'heldout'
"""


def product_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and label: accepted train reviews, the label's share within the product and
    the product's share of all accepted train reviews, to see how far busy products skew the classes.

    Counts are aggregated map-side before the shuffle, so a product holding a
    large share of the rows costs no more than any other.
    """
    sides = ReviewCorpus(spark, tables_dir).sides
    per = sides.groupBy("product_id", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = per.agg(F.sum("rows").alias("n")).first()["n"] or 0
    per_product = per.groupBy("product_id").agg(F.sum("rows").alias("product_rows"))
    return per.join(per_product, "product_id").select(
        "product_id",
        "label",
        F.col("rows").cast("bigint"),
        F.col("product_rows").cast("bigint"),
        (F.col("rows") / F.col("product_rows")).alias("label_share"),
        (F.col("product_rows") / F.lit(total)).alias("product_share"),
    )


PRODUCT_LABEL_BALANCE_SQL = """
WITH a AS (SELECT DISTINCT review_id, product_id, label FROM labelled_reviews
           WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names)),
per AS (SELECT product_id, label, count(*) AS "rows" FROM a GROUP BY ALL),
prod AS (SELECT product_id, sum("rows") AS product_rows FROM per GROUP BY ALL)
SELECT per.product_id, per.label, per."rows", prod.product_rows, per."rows" / prod.product_rows AS label_share,
       prod.product_rows / (SELECT count(*) FROM a) AS product_share
FROM per JOIN prod USING (product_id)
"""


def late_loaded_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and UTC month of loading, all reviews and those loaded 30 days or more after posting."""
    loaded = F.unix_micros("loaded_at")
    month = F.trunc(utc_date("loaded_at"), "month")
    # Copies of a review_id are equal, so any one of them will do.
    return (
        read_table(spark, tables_dir, "labelled_reviews")
        .select("review_id", "file_name", month.alias("month"), (loaded - F.unix_micros("posted_at") >= 30 * 86400 * 10**6).alias("late"))
        .distinct()
        .groupBy("file_name", "month")
        .agg(F.count("*").alias("reviews"), F.count_if("late").alias("late_reviews"))
    )


LATE_LOADED_REVIEWS_SQL = """
SELECT file_name, CAST(date_trunc('month', loaded_at) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE loaded_at - posted_at >= INTERVAL 720 HOUR) AS late_reviews
FROM (SELECT DISTINCT review_id, file_name, loaded_at, posted_at FROM labelled_reviews)
GROUP BY ALL
"""
