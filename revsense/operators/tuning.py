"""Cross-validation over fixed folds and grid search.

Folds come from a hash of the row key (see ``functions.keys``), so scores
are reproducible.  The linear models of all points are fitted together, those
that leave out a fold and those on all rows (see ``operators.linear_fits``): a
pass over the rows costs more than another model in it, so the chosen point
needs no passes of its own.  A model that only needs sums over rows, such as
naive Bayes, gets all its fits from one aggregation: the sums of all rows less
those of a fold.  Each fold is then read once and scored by all models of all
points together.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.operators.linear_fits import LinearFit
from revsense.operators.metrics import weighted_f1_scores

# Fits linear models, each without the rows of its fold, if it has one.
FitLinear = Callable[[list[LinearFit]], list[Model]]


@dataclass
class Candidate:
    """A model with its grid and a prediction function ``(df, model, out) -> df``.

    ``points`` is the grid of a linear model.  ``fit_folds`` replaces it where one
    pass gives all fits: from the rows and the number of folds to the model of each
    (point, fold) without the fold's rows, and of each (point, None) with all rows.
    """

    name: str
    predict: Callable
    points: tuple[LinearFit, ...] = ()
    fit_folds: Callable[[DataFrame, int], dict] | None = None


def cross_validate(
    data: DataFrame,
    candidates: list[Candidate],
    num_folds: int = 3,
    parallelism: int = 4,
    fold_col: str = "fold",
    fit_linear: FitLinear | None = None,
) -> tuple[dict[str, list[tuple[int, int, float]]], dict]:
    """Weighted F1 of each candidate's grid points on each held-out fold.

    Returns, per candidate name, sorted (point_index, fold, f1) triples; and the
    model of every point fitted on all rows, by (name, point_index).
    """
    models: dict[tuple, Model] = {}
    for c in candidates:
        if c.fit_folds:
            models |= {(c.name, *key): model for key, model in c.fit_folds(data, num_folds).items()}
    linear = {(c.name, i, k): replace(fit, fold=k) for c in candidates for i, fit in enumerate(c.points) for k in (*range(num_folds), None)}
    if linear:
        models |= zip(linear, fit_linear(list(linear.values())))
    predict = {c.name: c.predict for c in candidates}

    def score(k: int) -> list:
        """One pass over a fold, with a prediction column for each model."""
        own = {f"p{i}": key for i, key in enumerate(key for key in models if key[2] == k)}
        scored = data.where(F.col(fold_col) == k)
        for column, key in own.items():
            scored = predict[key[0]](scored, models[key], column)
        f1 = weighted_f1_scores(scored, "label", {column: column for column in own})
        return [(*key, f1[column]) for column, key in own.items()]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = [s for fold in pool.map(score, range(num_folds)) for s in fold]
    result: dict = {c.name: [] for c in candidates}
    for name, point, k, f1 in scores:
        result[name].append((point, k, f1))
    return {n: sorted(v) for n, v in result.items()}, {key[:2]: m for key, m in models.items() if key[2] is None}


def pick_best(scores: list[tuple[int, int, float]], n_points: int) -> tuple[int, list[float]]:
    """Index of the point with the largest mean score (the earliest on a tie) and all means."""
    means = []
    for i in range(n_points):
        vals = [s for p, _, s in scores if p == i]
        means.append(sum(vals) / len(vals) if vals else float("-inf"))
    best = max(range(n_points), key=lambda i: (means[i], -i))
    return best, means
