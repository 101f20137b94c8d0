import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revsense.operators import features as feat
from revsense.operators import models as M

ROWS = [
    (0, ["good", "good", "phone"], 0.0),
    (1, ["good", "case"], 0.0),
    (2, ["bad", "phone"], 1.0),
    (3, ["bad", "bad", "bad", "bad", "case", "rare"], 1.0),
    (4, [], 1.0),
]
SCORES = [(-3.1034, -4.7291), (-2.4896, -3.2176), (-3.2692, -2.1804), (-7.4495, -3.6032), (-0.8473, -0.5596)]


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(ROWS, "id long, text_terms array<string>, label double")
    vocab = feat.fit_vocabulary(feat.long_terms(df, "id", ["text"]), "id", ["text"], size=30000, min_df=2.0)
    idf_rows = feat.with_idf(vocab).collect()
    vectors = PipelineModel(feat.vector_stages(vocab, idf_rows)).transform(df)
    return df, vocab, idf_rows, vectors


def test_vocabulary_order_and_idf(small):
    _df, vocab, idf_rows, _v = small
    terms = [r.term for r in vocab.terms.orderBy("term_index").collect()]
    assert terms == ["bad", "good", "case", "phone"]
    assert all(abs(r.idf - math.log(6 / 3)) < 1e-12 for r in idf_rows)
    assert vocab.rows == 5


def test_vocabulary_cap_breaks_ties_by_term(spark):
    df = spark.createDataFrame(ROWS, "id long, text_terms array<string>, label double")
    for n in (1, 3):
        vocab = feat.fit_vocabulary(feat.long_terms(df.repartition(n), "id", ["text"]), "id", ["text"], 3, 2.0)
        assert [r.term for r in vocab.terms.orderBy("term_index").collect()] == ["bad", "good", "case"]


def test_naive_bayes_scores(small):
    _df, _vocab, _idf, vectors = small
    model = M.naive_bayes(1.0).fit(vectors)
    assert abs(model.pi[0] - math.log(3 / 7)) < 1e-12 and abs(model.pi[1] - math.log(4 / 7)) < 1e-12
    out = M.predict_naive_bayes(vectors, model, "prediction", "best").orderBy("id")
    raw = model.copy().setRawPredictionCol("raw").transform(vectors).orderBy("id")
    scores = [tuple(r[0]) for r in raw.select(vector_to_array("raw")).collect()]
    for got, want in zip(scores, SCORES):
        assert abs(got[0] - want[0]) < 1e-4 and abs(got[1] - want[1]) < 1e-4
    assert [r.prediction for r in out.collect()] == [0, 0, 1, 1, 1]
    assert abs(out.collect()[0].best - (-3.1034)) < 1e-4


def test_term_counts_and_weights_long(small, spark):
    df, vocab, _idf, _v = small
    counts = feat.term_counts(feat.long_terms(df, "id", ["text"]), "id", vocab)
    got = {(r.id, r.term_index): r["count"] for r in counts.collect()}
    assert got[(3, 0)] == 4 and (3, 4) not in got and (4, 0) not in got
    w = feat.tfidf(counts, vocab).where("id = 0 AND term_index = 1").first()
    assert abs(w.weight - 2 * math.log(2)) < 1e-12


def _separable(spark, classes=2, n=40):
    rows = []
    for i in range(n):
        c = i % classes
        rows.append((i, [f"w{c}"] * 3 + ["shared"], float(c)))
    return spark.createDataFrame(rows, "id long, text_terms array<string>, label double")


@pytest.mark.parametrize("classes", [2, 3])
def test_linear_models_separate_separable_data(spark, classes):
    df = _separable(spark, classes)
    vocab = feat.fit_vocabulary(feat.long_terms(df, "id", ["text"]), "id", ["text"], 100, 1.0)
    v = PipelineModel(feat.vector_stages(vocab, feat.with_idf(vocab).collect())).transform(df).cache()
    ovr = M.one_vs_rest(0.01, 50, 2).fit(v)
    p = M.predict_one_vs_rest(v, ovr, "p")
    assert p.where(F.col("p") != F.col("label").cast("int")).count() == 0
    lr = M.logistic(0.01, 0.0, 50).fit(v)
    assert M.predict_logistic(v, lr, "p").where(F.col("p") != F.col("label").cast("int")).count() == 0
    if classes == 2:
        svm = M.linear_svm(0.01, 50).fit(v)
        out = M.predict_linear_svm(v, svm, "p", "margin")
        assert out.where(F.col("p") != F.col("label").cast("int")).count() == 0
        assert out.where((F.col("margin") > 0) != (F.col("p") == 1)).count() == 0


def test_one_vs_rest_scores_on_a_stream(spark, tmp_path):
    df = _separable(spark, 3)
    vocab = feat.fit_vocabulary(feat.long_terms(df, "id", ["text"]), "id", ["text"], 100, 1.0)
    stages = feat.vector_stages(vocab, feat.with_idf(vocab).collect())
    v = PipelineModel(stages).transform(df)
    ovr = M.one_vs_rest(0.01, 50, 2).fit(v)
    df.write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows"))
    scored = M.predict_one_vs_rest(PipelineModel(stages).transform(stream), ovr, "p").select("id", "p")
    q = scored.writeStream.format("memory").queryName("ovr_stream").start()
    q.processAllAvailable()
    q.stop()
    batch = {r.id: r.p for r in M.predict_one_vs_rest(v, ovr, "p").select("id", "p").collect()}
    assert {r.id: r.p for r in spark.sql("SELECT * FROM ovr_stream").collect()} == batch


def test_naive_bayes_keeps_the_indices_of_a_missing_class(spark, small):
    _df, _vocab, _idf, vectors = small
    # Class 1 has no rows; its parameters come from smoothing alone.
    rows = vectors.withColumn("label", F.col("label") * 2)
    model = M.fit_naive_bayes(rows, 3)
    n_terms = len(model.theta.toArray()[0])
    assert [round(p, 12) for p in model.pi] == [round(math.log(n / 8), 12) for n in (3, 1, 4)]
    assert all(abs(t - math.log(1 / n_terms)) < 1e-12 for t in model.theta.toArray()[1])
    assert [r.prediction for r in M.predict_naive_bayes(vectors, model, "prediction").orderBy("id").collect()] == [0, 0, 2, 2, 2]


def test_stems_do_not_depend_on_the_number_of_frequent_tokens(spark):
    rows = [(1, ["running", "cats", "running", "ponies"]), (2, []), (3, ["relational", "cats"])]
    kept = spark.createDataFrame(rows, "id long, text_kept array<string>")
    want = {1: ["run", "cat", "run", "poni"], 2: [], 3: ["relat", "cat"]}
    for frequent in (1, 1000):
        assert {r.id: r.text_terms for r in feat.with_batch_stems(kept, "id", ["text"], frequent).collect()} == want


def test_stemming_moves_no_rows(spark):
    kept = spark.createDataFrame([(1, ["running"]), (1, None), (None, ["cats", "cats"])], "id long, text_kept array<string>")
    stemmed = feat.with_batch_stems(kept, "id", ["text"])
    assert "Exchange" not in stemmed._jdf.queryExecution().executedPlan().toString()
    assert [(r.id, r.text_terms) for r in stemmed.collect()] == [(1, ["run"]), (1, []), (None, ["cat", "cat"])]
