"""Builders of DuckDB reference SQL for the text, vocabulary and naive Bayes jobs.

The tests run these statements over the same tables (registered as views)
and compare them with the Spark jobs.  They restate each definition directly
(explode, count, rank, sum, log) rather than reusing the Spark operators;
only the Porter rules are shared, spelled for DuckDB by the stemmer module.
"""

from __future__ import annotations

from revsense.functions.porter import stem_array_sql, stem_word_sql

TOKEN = "[a-z0-9_]+"
MD5_INT = "('0x' || substr(md5({s}), 1, 8))::BIGINT"


def prepared(src: str, id_col: str, fields, extra=()) -> str:
    """CTEs sw, tk, kp, tm: tokens, kept tokens and terms per (id, field) of CTE ``src``."""
    cols = ", ".join([id_col, *extra])
    parts = " UNION ALL ".join(
        f"SELECT {cols}, '{f}' AS field, regexp_extract_all(lower(coalesce({f}, '')), '{TOKEN}') AS tokens FROM {src}"
        for f in fields
    )
    return f"""
sw AS (SELECT list(lower(word)) AS words FROM stop_words),
tk AS ({parts}),
kp AS (SELECT tk.*, list_filter(tokens, lambda x: NOT list_contains(sw.words, x)) AS k FROM tk, sw),
tm AS (SELECT *, {stem_array_sql('k', 'duckdb')} AS terms FROM kp)"""


def vocabulary(fit_ids: str, id_col: str, size: int = 30000, min_df: int = 2) -> str:
    """CTEs fit, n_fit, stats, vocab, widths, idf over terms of the ids in CTE ``fit_ids``."""
    return f"""
fit AS (SELECT tm.* FROM tm JOIN {fit_ids} USING ({id_col})),
n_fit AS (SELECT count(DISTINCT {id_col}) AS n FROM fit),
occ_fit AS (SELECT {id_col}, field, term, count(*) AS c
            FROM (SELECT {id_col}, field, unnest(terms) AS term FROM fit) GROUP BY ALL),
stats AS (SELECT field, term, sum(c) AS cnt, count(*) AS doc_freq FROM occ_fit
          GROUP BY field, term HAVING count(*) >= {min_df}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY cnt DESC, term) AS rk FROM stats),
vocab AS (SELECT field, term, (rk - 1)::INTEGER AS term_index, cnt, doc_freq FROM ranked WHERE rk <= {size}),
widths AS (SELECT field, count(*) AS w FROM vocab GROUP BY field),
idf AS (SELECT v.*, ln((n_fit.n + 1) / (v.doc_freq + 1)) AS idf FROM vocab v, n_fit)"""


def features(id_col: str, fields) -> str:
    """CTEs occ_all, counts, weights, feats: per-id vocabulary counts, TF-IDF and feature index."""
    offsets = []
    for i, f in enumerate(fields):
        before = " + ".join(
            f"coalesce((SELECT w FROM widths WHERE field = '{g}'), 0)" for g in fields[:i]
        ) or "0"
        offsets.append(f"WHEN '{f}' THEN {before}")
    return f"""
occ_all AS (SELECT {id_col}, field, term, count(*) AS c
            FROM (SELECT {id_col}, field, unnest(terms) AS term FROM tm) GROUP BY ALL),
counts AS (SELECT o.{id_col}, o.field, i.term_index, o.c, i.idf
           FROM occ_all o JOIN idf i ON i.field = o.field AND i.term = o.term),
weights AS (SELECT {id_col}, field, term_index, c, c * idf AS weight FROM counts),
feats AS (SELECT {id_col}, (CASE field {' '.join(offsets)} END + term_index)::INTEGER AS feature_index,
                 weight AS value FROM weights),
width AS (SELECT coalesce(sum(w), 0) AS v FROM widths)"""


def dictionary(labelled_fit: str, label_col: str = "label") -> str:
    """CTE dict: labels of CTE ``labelled_fit`` by rows descending, then label."""
    return f"""
dict AS (SELECT {label_col} AS label, (row_number() OVER (ORDER BY n DESC, {label_col}) - 1)::INTEGER AS label_index
         FROM (SELECT {label_col}, count(*) AS n FROM {labelled_fit} WHERE {label_col} IS NOT NULL GROUP BY 1))"""


def naive_bayes(train: str, id_col: str, smoothing: float = 1.0, ns: str = "") -> str:
    """CTEs nc, s_cf, tot, prior, params for naive Bayes on (id, label_index) rows of ``train``.

    ``ns`` prefixes the CTE names so that several fits can share one statement.
    """
    a = smoothing
    return f"""
{ns}k_n AS (SELECT count(*) AS k, (SELECT count(*) FROM {train}) AS n FROM dict),
{ns}nc AS (SELECT d.label_index, count(t.{id_col}) AS n FROM dict d LEFT JOIN {train} t USING (label_index)
       GROUP BY d.label_index),
{ns}s_cf AS (SELECT t.label_index, f.feature_index, sum(f.value) AS s FROM feats f JOIN {train} t USING ({id_col})
         GROUP BY ALL),
{ns}tot AS (SELECT d.label_index, coalesce(sum(s.s), 0) AS total FROM dict d LEFT JOIN {ns}s_cf s USING (label_index)
        GROUP BY d.label_index),
{ns}prior AS (SELECT nc.label_index, ln((nc.n + {a}) / (k_n.n + k_n.k * {a})) AS prior FROM {ns}nc nc, {ns}k_n k_n),
{ns}params AS (SELECT g.label_index, g.feature_index, p.prior,
                  ln((coalesce(s.s, 0) + {a}) / (t.total + width.v * {a})) AS theta
           FROM (SELECT d.label_index, unnest(range(0, width.v::BIGINT))::INTEGER AS feature_index FROM dict d, width) g
           JOIN {ns}prior p USING (label_index) JOIN {ns}tot t USING (label_index) CROSS JOIN width
           LEFT JOIN {ns}s_cf s ON s.label_index = g.label_index AND s.feature_index = g.feature_index)"""


def naive_bayes_scores(rows: str, id_col: str, smoothing: float = 1.0, ns: str = "") -> str:
    """CTEs sc, pred: scores of the ids in ``rows`` per class and the best class (ties to the lowest index)."""
    a = smoothing
    return f"""
{ns}rf AS (SELECT f.* FROM feats f JOIN {rows} r USING ({id_col})),
{ns}lin AS (SELECT rf.{id_col}, t.label_index,
               sum(rf.value * (ln(coalesce(s.s, 0) + {a}) - ln(t.total + width.v * {a}))) AS dot
        FROM {ns}rf rf CROSS JOIN {ns}tot t CROSS JOIN width LEFT JOIN {ns}s_cf s
          ON s.label_index = t.label_index AND s.feature_index = rf.feature_index
        GROUP BY ALL),
{ns}sc AS (SELECT r.{id_col}, p.label_index, p.prior + coalesce(l.dot, 0) AS score
       FROM {rows} r CROSS JOIN {ns}prior p
       LEFT JOIN {ns}lin l ON l.{id_col} = r.{id_col} AND l.label_index = p.label_index),
{ns}pred AS (SELECT {id_col}, label_index AS prediction, score AS best_score FROM {ns}sc
         QUALIFY row_number() OVER (PARTITION BY {id_col} ORDER BY score DESC, label_index) = 1)"""


def metrics(out: str, ns: str = "") -> str:
    """CTEs cells, pc, summary from (label_index, prediction) rows of ``out``."""
    return f"""
{ns}cells AS (SELECT label_index, prediction, count(*) AS c FROM {out} GROUP BY ALL),
{ns}act AS (SELECT label_index, sum(c) AS actual FROM {ns}cells GROUP BY 1),
{ns}prd AS (SELECT prediction AS label_index, sum(c) AS predicted FROM {ns}cells GROUP BY 1),
{ns}tps AS (SELECT label_index, sum(c) AS tp FROM {ns}cells WHERE label_index = prediction GROUP BY 1),
{ns}tot_n AS (SELECT sum(c) AS n FROM {ns}cells),
{ns}pc AS (SELECT a.label_index, a.actual::BIGINT AS actual, coalesce(p.predicted, 0)::BIGINT AS predicted,
              coalesce(t.tp, 0)::BIGINT AS tp, a.actual / tot_n.n AS weight,
              CASE WHEN coalesce(p.predicted, 0) = 0 THEN 0.0 ELSE coalesce(t.tp, 0) / p.predicted END AS "precision",
              coalesce(t.tp, 0) / a.actual AS recall,
              2 * coalesce(t.tp, 0) / (a.actual + coalesce(p.predicted, 0)) AS f1
       FROM {ns}act a LEFT JOIN {ns}prd p USING (label_index) LEFT JOIN {ns}tps t USING (label_index),
            {ns}tot_n tot_n),
{ns}summary AS (SELECT sum(actual)::BIGINT AS "rows", sum(tp) / sum(actual) AS accuracy,
                   sum(weight * "precision") AS "precision", sum(weight * recall) AS recall,
                   sum(weight * f1) AS f1 FROM {ns}pc)"""


def stem_word(ref: str) -> str:
    return stem_word_sql(ref, "duckdb")


def side_of(key: str, seed: int = 42) -> str:
    h = MD5_INT.format(s=f"'{seed}:' || {key}::VARCHAR")
    return f"CASE WHEN {h} % 100 < 80 THEN 'train' ELSE 'heldout' END"


def fold_of(key: str, seed: int = 42, folds: int = 3) -> str:
    h = MD5_INT.format(s=f"'fold:{seed}:' || {key}::VARCHAR")
    return f"({h} % {folds})::INTEGER"
