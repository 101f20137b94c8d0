"""Tokens against the tokenizers library; hard negatives and ranked search against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revsense.llm.byte_pairs import LONG_WORD, Encoder, load_vocabulary, tokenized_documents, with_decoded_text, with_token_ids
from revsense.llm.hard_negatives import hard_negatives, levels
from revsense.llm.ranked_search import search

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER)


def library_ids(texts):
    return [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]


def test_ids_equal_the_library_for_every_character(vocabulary):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x110000)])
    # Every character after a letter, a space and a digit, many in one text.
    joined = [f"a{c}b 1{c}2 {c}  {c}" for c in characters]
    texts = ["\n".join(joined[i : i + 1000]) for i in range(0, len(joined), 1000)]
    own = [np.frombuffer(ids, np.int32).tolist() for ids in Encoder(vocabulary).encode(texts)]
    assert own == library_ids(texts)


def test_long_words_merge_like_short_ones(vocabulary):
    pick = random.Random(1)
    for n in [1, 2, 3, LONG_WORD, LONG_WORD + 1, 700]:
        word = "".join(pick.choices("thein", k=n)).encode()
        short = vocabulary.merge_short(vocabulary.byte_ids[np.frombuffer(word, np.uint8)][None])
        assert short == [vocabulary.merge_long(word)]


# Texts made up for the test: special tokens, contractions, white space, long words, other scripts.
TEXTS = [
    None, "", " ", "They'll say 'so', won't they?  \t\n ok", "a<|endoftext|> b<|endoftext|>", "x" * 3000 + " " + "ab" * 999,
    "日本語のテキスト 12,345 ½", "👩‍👩‍👧 naïve café", "same", "same", "word " * 200_000,
]


def test_texts_come_back_whole(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    coded = with_decoded_text(with_token_ids(docs, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.ids for r in coded] == library_ids([t or "" for t in TEXTS])
    assert [r.decoded for r in coded] == [t or "" for t in TEXTS]
    odd = spark.createDataFrame([(None,), ([],), ([-1, 64, 99_999_999],)], "ids array<int>")
    assert [r.decoded for r in with_decoded_text(odd, vocabulary).collect()] == ["", "", "a"]


def test_document_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    ids = dict(zip(texts, library_ids(list(texts.values()))))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {(d, len(ids[d]), digest(",".join(map(str, ids[d]))), digest(t)) for d, t in texts.items()}
    assert {tuple(r) for r in tokenized_documents(spark, small_dir, TOKENIZER).collect()} == want


def plain_negatives(rows, is_anchor):
    best = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in best.items()}
    out = set()
    for a in filter(is_anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and whole[i][0] == whole[a][0]][:5]:
            near = [i for i in order if whole[i][0] != whole[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:10], 1)}
    return out


def test_hard_negatives_equal_a_plain_version(spark, monkeypatch):
    pick = random.Random(2)
    rows = [(i, [pick.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(24)], pick.randrange(3)) for i in range(300)]
    # Rows made up to be odd: missing parts, repeated ids and rows, ties, short and empty vectors.
    rows += [(None, rows[0][1], 1), (400, None, 1), (401, rows[1][1], None), (402, [1.0, None], 1), (403, [float("nan")] * 24, 1)]
    rows += [(404, [float("inf")] * 24, 1), (405, [1.0, 1.0], 1), (406, [], 2), rows[7], (8, rows[9][1], 0)]
    rows += [(500 + i, rows[0][1], i % 3) for i in range(60)]
    df = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id long, embedding array<float>, label int, score double")
    is_anchor = lambda i: i % 20 == 0
    want = plain_negatives(rows, is_anchor)
    assert want and {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 20 == 0).collect()} == want
    # Many small blocks give the same.
    monkeypatch.setattr("revsense.llm.hard_negatives.CHUNK", 2000)
    monkeypatch.setattr("revsense.llm.hard_negatives.BLOCK", 200)
    assert {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 20 == 0).collect()} == want
    assert hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_segments_bound_every_score():
    numbers = np.random.default_rng(3).integers(-300, 300, (40, 37))
    scores = numbers @ numbers.T
    found = levels(numbers)
    assert len(found) == 4
    for level in found:
        centre, spread = (level.mean * level.length) @ level.mean.T, level.deviation @ level.deviation.T
        assert (np.abs(scores - centre) <= spread + 1e-6).all()


def plain_search(docs, queries, k):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(d, Counter(words(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for query, text in queries:
        scores = []
        for d, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            gain = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
            scores.append((-sum(gain(w) for w in words(text) if c[w]), d))
        out += [(query, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("run", [40, 1 << 21])
def test_search_equals_a_plain_version(spark, monkeypatch, run):
    monkeypatch.setattr("revsense.llm.ranked_search.RUN_ENTRIES", run)
    monkeypatch.setattr("revsense.llm.ranked_search.QUERY_BYTES", run)
    pick = random.Random(4)
    vocabulary = [f"w{int(pick.paretovariate(0.6)) % 500}" for _ in range(2000)]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.randrange(1, 60)))) for i in range(400)]
    # Rows made up to be odd: nothing to find, ties and repeated rows, one very long text, other scripts.
    docs += [(900, None), (901, ""), (902, "?!"), (903, docs[5][1]), docs[6], (904, "W1 w2 " * 30_000), (905, "ÄB äb ÄB")]
    queries = [(i, " ".join(pick.choices(vocabulary, k=8))) for i in range(12)] + [(20, None), (21, ""), (22, "none-such"), (23, "äb ÄB W1 w1")]
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int")
    q = spark.createDataFrame([*queries, queries[0], (None, "w1")], "item_id long, text string")
    want = plain_search(docs, queries, 7)
    assert sorted(tuple(r) for r in search(d, q, 7).collect()) == want
    assert search(d.limit(0), q).count() == 0 and search(d, q.limit(0)).count() == 0
