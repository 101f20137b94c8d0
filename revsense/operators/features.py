"""Text preparation and TF-IDF features.

Preparation (tokenize, drop stop words, stem) is a stateless MLlib
``PipelineModel`` so it is saved with a bundle and runs unchanged on batch
and streaming frames.  Vocabulary and IDF are corpus aggregations written
as DataFrame jobs:

* per-term totals shuffle on ``(field, term)`` with map-side partial
  aggregation, so very frequent terms are combined before the shuffle;
* the terms of one review are counted where the review stands;
* the top ``size`` terms per field are a sorted limit per field, which
  Spark runs as a per-task top-k merged in one final task, so no task ever
  holds more than ``size`` terms per input partition.

The fitted vocabulary is at most ``size`` terms per field, which bounds the
broadcast lookups and the feature width.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    SQLTransformer,
    StopWordsRemover,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.config import TOKEN_PATTERN
from revsense.functions import porter
from revsense.functions.porter import stem_array_sql
from revsense.functions.text import tokenize_sql

# Largest vocabulary per field that may be broadcast as a lookup table.
MAX_BROADCAST_TERMS = 2_000_000
# The tokens whose stems a worker remembers, and the size of a bundle's stem dictionary.
# The number changes no term.
FREQUENT_TOKENS = 200_000
# Stages of ``preparation``: tokenize, drop stop words, stem.
PREPARATION_STAGES = 3


def tokens_col(field: str) -> str:
    return f"{field}_tokens"


def kept_col(field: str) -> str:
    return f"{field}_kept"


def terms_col(field: str) -> str:
    return f"{field}_terms"


def preparation(
    fields, stop_words: list[str], pattern: str = TOKEN_PATTERN, stem: bool = True
) -> PipelineModel:
    """Stateless preparation: ``<f>_tokens``, ``<f>_kept`` and ``<f>_terms`` per field.

    Nulls read as empty text; stop words are compared ignoring case; order and
    repeats of tokens are kept.
    """
    fields = list(fields)
    tok_sql = ", ".join(f"{tokenize_sql(f'`{f}`', pattern)} AS `{tokens_col(f)}`" for f in fields)
    stages = [SQLTransformer(statement=f"SELECT *, {tok_sql} FROM __THIS__")]
    stages.append(
        StopWordsRemover(
            inputCols=[tokens_col(f) for f in fields],
            outputCols=[kept_col(f) for f in fields],
            stopWords=list(stop_words),
            caseSensitive=False,
        )
    )
    if stem:
        stem_sql = ", ".join(f"{stem_array_sql(f'`{kept_col(f)}`')} AS `{terms_col(f)}`" for f in fields)
    else:
        stem_sql = ", ".join(f"`{kept_col(f)}` AS `{terms_col(f)}`" for f in fields)
    stages.append(SQLTransformer(statement=f"SELECT *, {stem_sql} FROM __THIS__"))
    return PipelineModel(stages)


@cache
def _remembering_stem(words: int) -> Callable[[str], str]:
    """The stemmer with the stems of the ``words`` words that a worker met last."""
    return lru_cache(words)(porter.stem)


def stems_of(tokens: str, frequent: int = FREQUENT_TOKENS) -> Column:
    """The stems of an array column of tokens, in place: order and repeats are kept.

    Each distinct token of a batch of rows is stemmed once.
    """

    @F.arrow_udf("array<string>")
    def stems(rows: pa.Array) -> pa.Array:
        words = rows.flatten().dictionary_encode()
        stem = _remembering_stem(frequent)
        found = pa.array([stem(w) for w in words.dictionary.to_pylist()], pa.string())
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), found.take(words.indices))

    return stems(F.col(tokens))


def kept_tokens(kept: DataFrame, fields) -> DataFrame:
    """(token) for every kept token of every field."""
    return kept.select(F.explode(F.concat(*[F.col(kept_col(f)) for f in fields])).alias("token"))


def frequent_stems(tokens: DataFrame, frequent: int = FREQUENT_TOKENS) -> DataFrame:
    """The stem dictionary of a corpus: (token, stem) of its ``frequent`` most frequent tokens."""
    top = tokens.groupBy("token").count().orderBy(F.desc("count"), "token").limit(frequent)
    return top.select("token", F.array("token").alias("own")).select("token", stems_of("own")[0].alias("stem"))


def with_batch_stems(kept: DataFrame, id_col: str, fields, frequent: int = FREQUENT_TOKENS) -> DataFrame:
    """``kept``, beginning with ``id_col``, with ``<f>_terms`` replaced by the stems of ``<f>_kept``."""
    terms = {terms_col(f): stems_of(kept_col(f), frequent) for f in fields}
    return kept.select(id_col, *[c for c in kept.columns if c != id_col and c not in terms]).withColumns(terms)


def prepare_batch(
    rows: DataFrame, id_col: str, fields, stop_words: list[str], pattern: str = TOKEN_PATTERN, stem: bool = True
) -> DataFrame:
    """Batch preparation: the same tokens and terms as ``preparation``, stemming many rows at a time."""
    out = preparation(fields, stop_words, pattern, stem=False).transform(rows)
    return with_batch_stems(out, id_col, fields) if stem else out


def prepare_with(
    prep: PipelineModel, rows: DataFrame, id_col: str, fields, stem: bool = True, keep=()
) -> DataFrame:
    """(id, the ``keep`` columns, ``<f>_terms``) by a saved preparation pipeline, stemming many rows at a time.

    ``stem`` tells whether the pipeline was made to stem.
    """
    stages = prep.stages
    out = PipelineModel(stages[: PREPARATION_STAGES - 1]).transform(rows)
    out = with_batch_stems(out, id_col, fields) if stem else stages[PREPARATION_STAGES - 1].transform(out)
    return out.select(*dict.fromkeys([id_col, *keep]), *[terms_col(f) for f in fields])


def long_terms(prepared: DataFrame, id_col: str, fields, extra=()) -> DataFrame:
    """Unpivot prepared fields to (id, [extra], field, terms)."""
    fields = list(fields)
    pairs = F.array(
        *[F.struct(F.lit(f).alias("field"), F.col(terms_col(f)).alias("terms")) for f in fields]
    )
    return prepared.select(id_col, *extra, F.inline(pairs))


def term_occurrences(terms: DataFrame, id_col: str) -> DataFrame:
    """(id, field, term, count): occurrences of each term per row and field."""
    return (
        terms.select(id_col, "field", F.explode("terms").alias("term"))
        .groupBy(id_col, "field", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


@dataclass
class Vocabulary:
    """Per-field vocabulary: ``terms`` holds (field, term, term_index, count, doc_freq)."""

    terms: DataFrame
    rows: int
    sizes: dict
    fields: tuple

    def offsets(self) -> dict:
        out, acc = {}, 0
        for f in self.fields:
            out[f] = acc
            acc += self.sizes.get(f, 0)
        return out

    def width(self) -> int:
        return sum(self.sizes.get(f, 0) for f in self.fields)


def fit_vocabulary(
    terms: DataFrame, id_col: str, fields, size: int = 30000, min_df: float = 2.0
) -> Vocabulary:
    """Fit the per-field vocabulary on long-format terms, one row per id and field.

    ``doc_freq`` counts rows containing the term and ``count`` its total
    occurrences.  Terms with ``doc_freq >= min_df`` are kept (``min_df`` below
    1 is a share of rows), then the ``size`` terms with the largest count,
    ties broken by term in code-point order; ``term_index`` numbers them from 0.
    """
    fields = tuple(fields)
    # Long terms hold one row per id and field, so the rows of one field count the ids.
    rows = terms.where(F.col("field") == fields[0]).count()
    threshold = min_df if min_df >= 1.0 else min_df * rows
    # Every place of a term, and once more the terms of each row without repeats.
    places = terms.select("field", F.explode("terms").alias("term"), F.lit(1).alias("place"), F.lit(0).alias("row"))
    rows_with = terms.select("field", F.explode(F.array_distinct("terms")).alias("term"), F.lit(0).alias("place"), F.lit(1).alias("row"))
    both = places.unionByName(rows_with)
    kept = None
    for f in fields:
        stats = (
            both.where(F.col("field") == f)
            .groupBy("field", "term")
            .agg(F.sum("place").alias("count"), F.sum("row").alias("doc_freq"))
            .where(F.col("doc_freq") >= F.lit(threshold))
        )
        # Top ``size`` of one field: each task keeps its own best ``size`` terms and one
        # final task merges them, so no task holds a field's whole term list.
        top = stats.orderBy(F.desc("count"), F.asc("term")).limit(size)
        kept = top if kept is None else kept.unionByName(top)
    # At most ``size`` rows per field reach this window.
    rank = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("count"), F.asc("term")))
    vocab = kept.withColumn("rank", rank).select(
        "field",
        "term",
        (F.col("rank") - 1).cast("int").alias("term_index"),
        F.col("count").cast("bigint").alias("count"),
        F.col("doc_freq").cast("bigint").alias("doc_freq"),
    )
    if size > MAX_BROADCAST_TERMS:
        raise ValueError("vocabulary larger than the broadcast bound; lower the size")
    # At most ``size`` terms a field: held by the driver, so nothing stays cached on the executors.
    found = vocab.toArrow()
    sizes = Counter(found["field"].to_pylist())
    vocab = terms.sparkSession.createDataFrame(found, vocab.schema)
    return Vocabulary(vocab, rows, {f: sizes[f] for f in fields}, fields)


def with_idf(vocab: Vocabulary) -> DataFrame:
    """(field, term_index, term, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1))."""
    n = vocab.rows
    return vocab.terms.select(
        "field",
        "term_index",
        "term",
        "doc_freq",
        F.log((F.lit(n) + 1) / (F.col("doc_freq") + 1)).alias("idf"),
    )


def count_vectors(terms: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Long terms with ``counts``, the places and counts of their vocabulary terms; others are ignored.

    Each row's terms are counted in place against the vocabulary, which holds at
    most ``size`` terms per field, so nothing is shuffled.
    """
    words: dict = {f: [] for f in vocab.fields}
    for r in vocab.terms.select("field", "term_index", "term").collect():
        words[r["field"]].append((r["term_index"], r["term"]))
    out = None
    for f, own in words.items():
        rows = terms.where(F.col("field") == f)
        if own:
            model = CountVectorizerModel.from_vocabulary([t for _, t in sorted(own)], inputCol="terms", outputCol="counts")
            vector = F.unwrap_udt(F.col("counts"))
            found = model.transform(rows).withColumn("counts", F.struct(vector["indices"].alias("indices"), vector["values"].alias("values")))
        else:
            none = F.struct(F.array().cast("array<int>").alias("indices"), F.array().cast("array<double>").alias("values"))
            found = rows.withColumn("counts", none)
        out = found if out is None else out.unionByName(found)
    return out


def term_counts(terms: DataFrame, id_col: str, vocab: Vocabulary, keep=()) -> DataFrame:
    """(id, the ``keep`` columns, field, term_index, count) for vocabulary terms; others are ignored."""
    pairs = F.inline(F.arrays_zip("counts.indices", "counts.values")).alias("term_index", "count")
    out = count_vectors(terms, vocab).select(id_col, *keep, "field", pairs)
    return out.withColumn("count", F.col("count").cast("bigint"))


def tfidf(counts: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(id, field, term_index, weight) with weight = count * idf; no normalisation."""
    idf = F.broadcast(with_idf(vocab).select("field", "term_index", "idf"))
    return counts.join(idf, ["field", "term_index"]).withColumn(
        "weight", F.col("count") * F.col("idf")
    )


def feature_index(vocab: Vocabulary) -> F.Column:
    """Position in the assembled space: field offset plus term index."""
    offsets = vocab.offsets()
    expr = None
    for f, off in offsets.items():
        expr = F.when(F.col("field") == f, F.lit(off)) if expr is None else expr.when(F.col("field") == f, F.lit(off))
    return (expr + F.col("term_index")).cast("int")


def vector_model(vocab: Vocabulary) -> PipelineModel:
    """The fitted stages from ``<f>_terms`` to ``features``; collects the vocabulary, which is bounded."""
    return PipelineModel(vector_stages(vocab, with_idf(vocab).select("field", "term_index", "term", "idf").collect()))


def vector_stages(vocab: Vocabulary, idf_rows: list) -> list:
    """MLlib stages turning ``<f>_terms`` into one TF-IDF ``features`` vector.

    Counts use the fitted vocabulary in ``term_index`` order, weights are an
    element-wise product with the IDF vector, and the size hints let the
    assembler run on streams.  A field without vocabulary adds nothing.
    """
    if not idf_rows:
        raise ValueError("empty vocabulary; nothing to learn from")
    stages = []
    by_field: dict = {f: [] for f in vocab.fields}
    for r in idf_rows:
        by_field[r["field"]].append((r["term_index"], r["term"], r["idf"]))
    fields = [f for f in vocab.fields if by_field[f]]
    for f in fields:
        entries = sorted(by_field[f])
        words = [t for _, t, _ in entries]
        weights = [w for _, _, w in entries]
        size = len(words)
        cv = CountVectorizerModel.from_vocabulary(words, inputCol=terms_col(f), outputCol=f"{f}_tf")
        stages.append(cv)
        stages.append(
            ElementwiseProduct(
                scalingVec=Vectors.dense(weights), inputCol=f"{f}_tf", outputCol=f"{f}_tfidf"
            )
        )
        stages.append(VectorSizeHint(inputCol=f"{f}_tfidf", size=size, handleInvalid="error"))
    stages.append(VectorAssembler(inputCols=[f"{f}_tfidf" for f in fields], outputCol="features"))
    return stages
