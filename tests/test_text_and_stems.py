import random

from pyspark.sql import functions as F

import porter_paper
from revsense.functions import porter
from revsense.functions.porter import stem_array_sql, stem_word_sql
from revsense.functions.text import clean_text, normalized_text, tokenize, trim_edges
from revsense.operators.features import kept_col, preparation, terms_col

PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed",
    "plastered": "plaster", "motoring": "motor", "hopping": "hop", "falling": "fall",
    "filing": "file", "happy": "happi", "generalizations": "gener", "oscillators": "oscil",
}


def test_tokenize_examples(spark):
    rows = [("Don't buy: it isn't GOOD!",), ("café_au lait 3.5/5",), ("not good",), ("...!!",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert got == [
        ["don", "t", "buy", "it", "isn", "t", "good"],
        ["caf", "_au", "lait", "3", "5", "5"],
        ["not", "good"],
        [],
        [],
        [],
    ]


def test_tokens_ignore_case(spark):
    df = spark.createDataFrame([("GoOd PHONE",), ("good phone",)], "t string")
    a, b = [r[0] for r in df.select(tokenize(F.col("t"))).collect()]
    assert a == b


def test_stop_words_keep_order_and_repeats(spark):
    words = ["not", "it", "isn't", "don't", "t"]
    df = spark.createDataFrame([("Don't buy: IT isn't good, good",), ("",)], "a string")
    got = [r[0] for r in preparation(["a"], words, stem=False).transform(df).select(kept_col("a")).collect()]
    assert got == [["don", "buy", "isn", "good", "good"], []]


def test_clean_text_only_replaces_null(spark):
    df = spark.createDataFrame([(None,), ("  Keep <br /> As Is  ",), ("",)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["", "  Keep <br /> As Is  ", ""]


def test_normalized_text(spark):
    df = spark.createDataFrame([(" \tGreat Phone\n",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(normalized_text("t")).collect()] == ["great phone", None, None]


def test_paper_examples(spark):
    df = spark.createDataFrame([(w,) for w in PAPER_EXAMPLES], "w string")
    got = {r.w: r.s for r in df.select("w", F.expr(stem_word_sql("w")).alias("s")).collect()}
    assert got == PAPER_EXAMPLES


def test_stems_match_plain_reading_of_the_paper(spark):
    rnd = random.Random(7)
    words = []
    for suffix in ["ational", "tional", "ization", "ing", "ed", "eed", "ies", "sses", "ement", "ion",
                   "ness", "ful", "ical", "iviti", "abli", "ousli", "alli", "y", "e", "ll", "", "yy"]:
        for _ in range(150):
            stem = "".join(rnd.choice("aeiouybcdlmnrstwxz") for _ in range(rnd.randint(0, 7)))
            words.append(stem + suffix)
    words += ["sky", "by", "yyyy", "ayyy", "syzygy", "3d", "a_b", "x1y", "is", "a"]
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(4)
    got = df.select("w", F.expr(stem_word_sql("w")).alias("s")).collect()
    wrong = [(r.w, r.s, porter_paper.stem(r.w)) for r in got if r.s != porter_paper.stem(r.w)]
    assert not wrong, wrong[:10]
    assert [w for w in words if porter.stem(w) != porter_paper.stem(w)] == []
    assert all(len(r.s) <= len(r.w) for r in got)


def test_stem_array_keeps_order_drops_nulls(spark):
    df = spark.createDataFrame(
        [(["hopping", "is", None, "hopping", "a1"],), (None,), ([],)], "a array<string>"
    )
    got = [r[0] for r in df.select(F.expr(stem_array_sql("a"))).collect()]
    assert got == [["hop", "is", "hop", "a1"], [], []]


def test_preparation_runs_on_a_stream(spark, tmp_path):
    rows = spark.createDataFrame([("Great phones", "Loved the hopping cats")], "title string, review string")
    rows.write.parquet(str(tmp_path / "in"))
    prep = preparation(["title", "review"], ["the"])
    stream = spark.readStream.schema("title string, review string").parquet(str(tmp_path / "in"))
    q = prep.transform(stream).select(terms_col("review")).writeStream.format("memory").queryName("prep_out").start()
    q.processAllAvailable()
    q.stop()
    assert spark.sql("SELECT * FROM prep_out").collect()[0][0] == ["love", "hop", "cat"]


def test_trimming_is_quick_on_long_inner_space(spark):
    text = " \t\x0b a" + " " * 1_000_000 + "b  \r\n"
    got = spark.createDataFrame([(text,)], "t string").select(trim_edges("t")).first()[0]
    assert got == "a" + " " * 1_000_000 + "b "
