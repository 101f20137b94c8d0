from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from revsense.functions.keys import fold_of, split_side
from revsense.functions.labels import decode_label, display_name, encode_label
from revsense.functions.vote import majority_vote
from revsense.operators import metrics
from revsense.operators.labels import dictionary_labels, label_dictionary


def _dictionary(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    return dictionary_labels(label_dictionary(df))


def test_dictionary_order(spark):
    assert _dictionary(spark, ["2", "1", "1", "2"]) == ["1", "2"]
    assert _dictionary(spark, ["2", "2", "1"]) == ["2", "1"]
    assert _dictionary(spark, ["10", "2"]) == ["10", "2"]


def test_dictionary_ignores_partitioning(spark):
    labels = ["a"] * 5 + ["b"] * 5 + ["c"] * 3
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    for n in (1, 3, 7):
        assert dictionary_labels(label_dictionary(df.repartition(n))) == ["a", "b", "c"]


def test_encode_decode(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), (None,), (" 2",), ("2.0",)], "label string")
    enc = [r[0] for r in df.select(encode_label("label", ["1", "2"])).collect()]
    assert enc == [0, 1, -1, -1, -1, -1]
    idx = spark.createDataFrame([(-1,), (0,), (1,), (5,)], "i int")
    dec = idx.select(decode_label("i", ["2", "1"]).alias("l"))
    named = dec.select("l", display_name("l", {"1": "Negative", "2": "Positive"}).alias("n")).collect()
    assert [(r.l, r.n) for r in named] == [(None, None), ("2", "Positive"), ("1", "Negative"), (None, None)]


def _vote(votes):
    return majority_vote(*[F.get(votes, F.lit(i)) for i in range(5)])


def test_vote_examples(spark):
    rows = [([1, 1, 0],), ([0, 1, 0],), ([2, 0, 1],), ([1, 0, 0, 1],), ([],), (None,), ([None, 1, None],)]
    df = spark.createDataFrame(rows, "v array<int>")
    assert [r[0] for r in df.select(_vote("v")).collect()] == [1, 0, 2, 1, -1, -1, 1]
    three = spark.createDataFrame([(1, 1, 0), (None, None, None)], "a int, b int, c int")
    assert [r[0] for r in three.select(majority_vote("a", "b", "c")).collect()] == [1, -1]


def _counter_vote(votes):
    valid = [v for v in votes if v is not None]
    if not valid:
        return -1
    counts = Counter(valid)
    best = max(counts.values())
    return next(v for v in valid if counts[v] == best)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.integers(0, 3)), max_size=5), min_size=1, max_size=20))
def test_vote_matches_a_plain_counter(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "v array<int>")
    assert [r[0] for r in df.select(_vote("v")).collect()] == [_counter_vote(v) for v in lists]


PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (-1, 0)]


def test_metric_example(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction int")
    r = metrics.compare_models(df, "label", {"m": "prediction"}).first()
    assert (r.rows, r.accuracy, r.precision, r.recall, r.f1) == (7, 0.428571, 0.309524, 0.428571, 0.359184)


def test_metrics_agree_with_mllib(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in PAIRS if a >= 0], "label double, prediction double")
    mine = metrics.compare_models(df, "label", {"m": "prediction"}, digits=None).first()
    for name, value in (("accuracy", mine.accuracy), ("weightedPrecision", mine.precision),
                        ("weightedRecall", mine.recall), ("f1", mine.f1)):
        ev = MulticlassClassificationEvaluator(metricName=name)
        assert abs(ev.evaluate(df) - value) < 1e-12


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-1, 3), st.integers(0, 3)), min_size=1, max_size=40))
def test_weighted_recall_equals_accuracy(spark, pairs):
    df = spark.createDataFrame(pairs, "label int, prediction int")
    r = metrics.compare_models(df, "label", {"m": "prediction"}, digits=None).first()
    assert abs(r.recall - r.accuracy) < 1e-12


def test_every_row_is_scored_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def model(label):
        scored.add(1)
        return max(label, 0)

    rows = spark.createDataFrame([(a,) for a, _ in PAIRS], "label int")
    predicted = rows.withColumn("prediction", model.asNondeterministic()("label"))
    got = metrics.weighted_f1_scores(predicted, "label", {"m": "prediction"})
    assert 0 < got["m"] <= 1 and scored.value == len(PAIRS)


def test_classes_without_true_rows_or_predictions(spark):
    cells = spark.createDataFrame([("m", 0, 0, 3), ("m", 0, 2, 1), ("m", 1, 0, 2), ("m", -1, 1, 4)], "model string, label int, prediction int, rows long")
    found = {r.label_index: (r.actual, r.predicted, r.tp, r.weight) for r in metrics.per_class(cells).collect()}
    assert found == {0: (4, 5, 3, 0.4), 1: (2, 4, 0, 0.2), -1: (4, 0, 0, 0.4)}


def test_split_and_fold_are_keyed(spark):
    import hashlib

    df = spark.createDataFrame([(i,) for i in range(200)], "review_id long")
    got = {r.review_id: (r.side, r.fold) for r in df.select("review_id", split_side("review_id").alias("side"),
                                                             fold_of("review_id").alias("fold")).collect()}

    def h(s):
        return int(hashlib.md5(s.encode()).hexdigest()[:8], 16)

    for i in range(200):
        side = "train" if h(f"42:{i}") % 100 < 80 else "heldout"
        assert got[i] == (side, h(f"fold:42:{i}") % 3)
    again = df.repartition(7).select("review_id", split_side("review_id").alias("side")).collect()
    assert {r.review_id: r.side for r in again} == {k: v[0] for k, v in got.items()}


def test_split_sizes_zero_side(spark):
    from revsense.operators.sampling import split_sizes

    df = spark.createDataFrame([("train",), ("train",)], "side string")
    assert sorted(tuple(r) for r in split_sizes(df).collect()) == [("heldout", 0), ("train", 2)]


def test_random_split_share(spark):
    from revsense.operators.sampling import random_split

    df = spark.range(20000).withColumnRenamed("id", "review_id")
    n = random_split(df, 0.8, 42).where(F.col("side") == "train").count()
    assert abs(n / 20000 - 0.8) <= 4 * (0.16 / 20000) ** 0.5
