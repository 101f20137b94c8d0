"""Naive Bayes jobs: parameters, predictions, metrics, smoothing search, explanations.

The model is MLlib's multinomial naive Bayes with smoothing 1, fitted on the
training side of the keyed split with features fitted on every accepted
train row.  Test-file predictions feed the metric jobs, which all come from
one confusion aggregation.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsense.config import TEST_FILE
from revsense.functions.labels import decode_label
from revsense.operators import metrics
from revsense.operators import models as M
from revsense.operators.tuning import cross_validate, pick_best
from revsense.plans import reference_sql as ref
from revsense.plans.corpus import ReviewCorpus, input_files
from revsense.plans.languages import language_predictions
from revsense.plans.training import naive_bayes_candidate


def fit_naive_bayes(corpus: ReviewCorpus, fit_on: str = "all", smoothing: float = 1.0) -> NaiveBayesModel:
    return M.fit_naive_bayes(corpus.training_frame(fit_on), len(corpus.labels(fit_on)), smoothing)


@lru_cache(maxsize=8)
def _cached_model(spark: SparkSession, tables_dir: str, files: str):
    corpus = ReviewCorpus(spark, tables_dir)
    return corpus, fit_naive_bayes(corpus)


def _model(spark: SparkSession, tables_dir: str):
    return _cached_model(spark, tables_dir, input_files(spark, tables_dir))


def predictions_of(corpus: ReviewCorpus, model: NaiveBayesModel, rows: DataFrame, fit_on: str = "all") -> DataFrame:
    """(review_id, label, title, review, label_index, prediction, best_score) for prepared rows."""
    v = corpus.vectors(rows, fit_on)
    return M.predict_naive_bayes(v, model, "prediction", "best_score")


def _test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus, model = _model(spark, tables_dir)
    return predictions_of(corpus, model, corpus.test_rows())


def naive_bayes_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label_index, feature_index, prior, theta) for every class and feature."""
    _corpus, model = _model(spark, tables_dir)
    return M.naive_bayes_parameters(spark, model)


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, label_index, prediction, best_score) for every test-file review."""
    return _test_predictions(spark, tables_dir).select("review_id", "label_index", "prediction", "best_score")


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _test_predictions(spark, tables_dir)
    return metrics.per_class(metrics.confusion(metrics.stack_predictions(p, "label_index", {"nb": "prediction"})))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rows, correct, accuracy) of naive Bayes on the test file."""
    p = _test_predictions(spark, tables_dir)
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("label_index")).alias("correct"),
    ).select("rows", "correct", F.try_divide(F.col("correct"), F.col("rows")).cast("double").alias("accuracy"))


def _weighted(spark: SparkSession, tables_dir: str, col: str, name: str) -> DataFrame:
    s = metrics.summary(_classes(spark, tables_dir))
    return s.select(F.col(col).alias(name))


def weighted_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weighted(spark, tables_dir, "precision", "weighted_precision")


def weighted_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weighted(spark, tables_dir, "recall", "weighted_recall")


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weighted(spark, tables_dir, "f1", "weighted_f1")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true class: actual, predicted, tp, weight, precision, recall, f1."""
    return _classes(spark, tables_dir).drop("model")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label_index, prediction, label, predicted_label, rows) for the test file."""
    corpus, _model_ = _model(spark, tables_dir)
    labels = corpus.labels()
    p = _test_predictions(spark, tables_dir)
    raw_label = F.when(F.col("label_index") >= 0, decode_label("label_index", labels)).otherwise(F.col("label"))
    return p.groupBy(
        "label_index", "prediction", raw_label.alias("label")
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        "label_index",
        "prediction",
        "label",
        decode_label("prediction", labels).alias("predicted_label"),
        "rows",
    )


def misclassified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test reviews naive Bayes gets wrong (every -1 label included), with their stored text."""
    corpus, _m = _model(spark, tables_dir)
    p = _test_predictions(spark, tables_dir).where(F.col("prediction") != F.col("label_index"))
    stored = corpus.select_reviews(F.col("file_name") == TEST_FILE).select("review_id", "label", "title", "review")
    return p.select("review_id", "label_index", "prediction", "best_score").join(stored, "review_id").select(
        "review_id", "label", "title", "review", "label_index", "prediction", "best_score"
    )


def top_terms_per_class(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Per class, the features whose theta most exceeds every other class's theta."""
    corpus, model = _model(spark, tables_dir)
    labels = corpus.labels()
    vocab = corpus.vocabulary()
    params = M.naive_bayes_parameters(spark, model).select("label_index", "feature_index", "theta")
    others = params.select(
        F.col("label_index").alias("other"), "feature_index", F.col("theta").alias("other_theta")
    )
    best_other = (
        params.join(others, "feature_index")
        .where(F.col("other") != F.col("label_index"))
        .groupBy("label_index", "feature_index")
        .agg(F.max("other_theta").alias("best_other"))
    )
    lift = params.join(best_other, ["label_index", "feature_index"]).select(
        "label_index", "feature_index", (F.col("theta") - F.col("best_other")).alias("lift")
    )
    # The window holds one class's features: at most the feature width.
    rank = F.row_number().over(Window.partitionBy("label_index").orderBy(F.desc("lift"), F.asc("feature_index")))
    ranked = lift.withColumn("rank", rank).where(F.col("rank") <= top)
    offsets = vocab.offsets()
    terms = vocab.terms.select(
        "field",
        "term",
        (F.col("term_index") + F.when(F.col("field") == "title", F.lit(offsets.get("title", 0))).otherwise(
            F.lit(offsets.get("review", 0))
        )).cast("int").alias("feature_index"),
    )
    return ranked.join(F.broadcast(terms), "feature_index").select(
        decode_label("label_index", labels).alias("label"),
        F.col("rank").cast("int"),
        "field",
        "term",
        "lift",
    )


def naive_bayes_smoothing_search(spark: SparkSession, tables_dir: str, grid=(0.5, 1.0, 2.0)) -> DataFrame:
    """Per smoothing value and fold: weighted F1, mean over folds, and the best point."""
    corpus = ReviewCorpus(spark, tables_dir)
    c, cand = corpus.config, naive_bayes_candidate(len(corpus.labels()), tuple(grid))
    scores = cross_validate(corpus.training_frame(), [cand], c.num_folds, c.parallelism)[0][cand.name]
    best, means = pick_best(scores, len(grid))
    rows = [(float(grid[p]), int(k), float(f1), float(means[p]), p == best) for p, k, f1 in scores]
    return spark.createDataFrame(rows, "smoothing double, fold int, f1 double, mean_f1 double, is_best boolean")


def naive_bayes_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out metrics of naive Bayes with vocabulary, IDF and dictionary fitted on the training side."""
    corpus = ReviewCorpus(spark, tables_dir)
    model = fit_naive_bayes(corpus, fit_on="train")
    p = predictions_of(corpus, model, corpus.heldout_rows(), fit_on="train")
    return metrics.compare_models(p, "label_index", {"naive_bayes": "prediction"}, digits=None).drop("model")


def naive_bayes_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out language predictions of TF-IDF naive Bayes over the shared documents."""
    return language_predictions(spark, tables_dir, "naive_bayes")


# Reference SQL (DuckDB, tables as views) used by the tests to check the jobs above.
_FIELDS = ("title", "review")
_PREP = f"""
r AS (SELECT DISTINCT review_id, file_name, label, title, review FROM labelled_reviews),
{ref.prepared('r', 'review_id', _FIELDS, extra=('file_name', 'label'))},
acc AS (SELECT review_id, label, {ref.side_of('review_id')} AS side FROM r
        WHERE file_name = 'train.csv' AND label IN (SELECT label FROM label_names))"""

_NB_TEST = f"""
WITH {_PREP},
acc_ids AS (SELECT review_id FROM acc),
{ref.vocabulary('acc_ids', 'review_id')},
{ref.features('review_id', _FIELDS)},
{ref.dictionary('acc')},
train AS (SELECT a.review_id, d.label_index FROM acc a JOIN dict d USING (label) WHERE a.side = 'train'),
{ref.naive_bayes('train', 'review_id')},
test AS (SELECT review_id FROM r WHERE file_name = 'test.csv'),
{ref.naive_bayes_scores('test', 'review_id')},
out AS (SELECT t.review_id, coalesce(d.label_index, -1) AS label_index, p.prediction, p.best_score,
               x.label, x.title, x.review
        FROM test t JOIN r x USING (review_id) LEFT JOIN dict d ON d.label = x.label JOIN pred p USING (review_id)),
{ref.metrics('out')}
"""

NAIVE_BAYES_PARAMETERS_SQL = _NB_TEST + "SELECT label_index, feature_index, prior, theta FROM params"
NAIVE_BAYES_PREDICTIONS_SQL = _NB_TEST + "SELECT review_id, label_index, prediction, best_score FROM out"
ACCURACY_SQL = _NB_TEST + """
SELECT count(*) AS "rows", count(*) FILTER (WHERE prediction = label_index) AS correct,
       count(*) FILTER (WHERE prediction = label_index) / count(*) AS accuracy FROM out
"""
WEIGHTED_PRECISION_SQL = _NB_TEST + 'SELECT "precision" AS weighted_precision FROM summary'
WEIGHTED_RECALL_SQL = _NB_TEST + "SELECT recall AS weighted_recall FROM summary"
WEIGHTED_F1_SQL = _NB_TEST + "SELECT f1 AS weighted_f1 FROM summary"
PER_CLASS_METRICS_SQL = _NB_TEST + 'SELECT label_index, actual, predicted, tp, weight, "precision", recall, f1 FROM pc'
CONFUSION_MATRIX_SQL = _NB_TEST + """
SELECT o.label_index, o.prediction, CASE WHEN o.label_index >= 0 THEN dl.label ELSE o.label END AS label,
       dp.label AS predicted_label, count(*) AS "rows"
FROM out o LEFT JOIN dict dl ON dl.label_index = o.label_index LEFT JOIN dict dp ON dp.label_index = o.prediction
GROUP BY ALL
"""
MISCLASSIFIED_REVIEWS_SQL = _NB_TEST + """
SELECT review_id, label, title, review, label_index, prediction, best_score FROM out WHERE prediction <> label_index
"""
TOP_TERMS_PER_CLASS_SQL = _NB_TEST + """,
lift AS (SELECT a.label_index, a.feature_index, a.theta - max(b.theta) AS lift
         FROM params a JOIN params b ON a.feature_index = b.feature_index AND b.label_index <> a.label_index
         GROUP BY a.label_index, a.feature_index, a.theta),
rk AS (SELECT *, row_number() OVER (PARTITION BY label_index ORDER BY lift DESC, feature_index) AS rank FROM lift),
fmap AS (SELECT field, term, (term_index + CASE field WHEN 'title' THEN 0
                ELSE (SELECT w FROM widths WHERE field = 'title') END)::INTEGER AS feature_index FROM vocab)
SELECT d.label, rk.rank::INTEGER AS rank, fmap.field, fmap.term, rk.lift
FROM rk JOIN dict d USING (label_index) JOIN fmap USING (feature_index) WHERE rk.rank <= 20
"""

NAIVE_BAYES_HOLDOUT_REPORT_SQL = f"""
WITH {_PREP},
acc_train AS (SELECT * FROM acc WHERE side = 'train'),
fit_ids AS (SELECT review_id FROM acc_train),
{ref.vocabulary('fit_ids', 'review_id')},
{ref.features('review_id', _FIELDS)},
{ref.dictionary('acc_train')},
train AS (SELECT a.review_id, d.label_index FROM acc_train a JOIN dict d USING (label)),
{ref.naive_bayes('train', 'review_id')},
held AS (SELECT review_id FROM acc WHERE side = 'heldout'),
{ref.naive_bayes_scores('held', 'review_id')},
out AS (SELECT h.review_id, coalesce(d.label_index, -1) AS label_index, p.prediction
        FROM acc h LEFT JOIN dict d USING (label) JOIN pred p USING (review_id) WHERE h.side = 'heldout'),
{ref.metrics('out')}
SELECT "rows", accuracy, "precision", recall, f1 FROM summary
"""

NAIVE_BAYES_MULTICLASS_SQL = f"""
WITH docs AS (SELECT doc_id, text, lang, {ref.side_of('doc_id')} AS side FROM documents WHERE lang IS NOT NULL),
{ref.prepared('docs', 'doc_id', ('text',), extra=('lang', 'side'))},
dtrain AS (SELECT * FROM docs WHERE side = 'train'),
fit_ids AS (SELECT doc_id FROM dtrain),
{ref.vocabulary('fit_ids', 'doc_id')},
{ref.features('doc_id', ('text',))},
{ref.dictionary('dtrain', 'lang')},
train AS (SELECT t.doc_id, d.label_index FROM dtrain t JOIN dict d ON d.label = t.lang),
{ref.naive_bayes('train', 'doc_id')},
held AS (SELECT doc_id FROM docs WHERE side = 'heldout'),
{ref.naive_bayes_scores('held', 'doc_id')}
SELECT h.doc_id, h.lang, p.prediction, d.label AS predicted_lang
FROM docs h JOIN pred p USING (doc_id) LEFT JOIN dict d ON d.label_index = p.prediction WHERE h.side = 'heldout'
"""


def _smoothing_search_sql(grid=(0.5, 1.0, 2.0), folds: int = 3) -> str:
    parts, fits = [], []
    for gi, a in enumerate(grid):
        for k in range(folds):
            ns = f"g{gi}f{k}_"
            parts.append(f"""
{ns}tr AS (SELECT review_id, label_index FROM cv WHERE fold <> {k}),
{ns}ev AS (SELECT review_id FROM cv WHERE fold = {k}),
{ref.naive_bayes(f'{ns}tr', 'review_id', a, ns)},
{ref.naive_bayes_scores(f'{ns}ev', 'review_id', a, ns)},
{ns}out AS (SELECT c.label_index, p.prediction FROM cv c JOIN {ns}pred p USING (review_id)),
{ref.metrics(f'{ns}out', ns)}""")
            fits.append(f"SELECT {a}::DOUBLE AS smoothing, {gi} AS pos, {k} AS fold, f1 FROM {ns}summary")
    return f"""
WITH {_PREP},
acc_ids AS (SELECT review_id FROM acc),
{ref.vocabulary('acc_ids', 'review_id')},
{ref.features('review_id', _FIELDS)},
{ref.dictionary('acc')},
cv AS (SELECT a.review_id, d.label_index, {ref.fold_of('a.review_id')} AS fold
       FROM acc a JOIN dict d USING (label) WHERE a.side = 'train'),
{','.join(parts)},
scores AS ({' UNION ALL '.join(fits)}),
means AS (SELECT smoothing, pos, avg(f1) AS mean_f1 FROM scores GROUP BY smoothing, pos),
best AS (SELECT pos FROM means ORDER BY mean_f1 DESC, pos LIMIT 1)
SELECT s.smoothing, s.fold::INTEGER AS fold, s.f1, m.mean_f1, s.pos = (SELECT pos FROM best) AS is_best
FROM scores s JOIN means m USING (smoothing, pos)
"""


NAIVE_BAYES_SMOOTHING_SEARCH_SQL = _smoothing_search_sql()
