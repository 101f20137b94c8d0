"""Many linear models fitted together over one set of training rows.

Tuning fits the same rows again and again: once for each grid point and fold.
Here all fits take their solver steps side by side, so one pass over the rows
gives the loss and gradient of every model that is still moving, and the number
of Spark jobs is that of the longest fit.  The rows are packed once and held by
the executors until the fits are done.  They are also checkpointed, so that a pass
does not send its tasks the plan that made the rows.

The models are those of MLlib: mean loss plus an elastic-net penalty on
features scaled to unit deviation, with an unpenalised intercept.  The driver
holds coefficients only, whose number the vocabulary bounds.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC, LinearSVCModel, LogisticRegressionModel, OneVsRestModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.session import checkpoint_root

# A task with fewer rows costs more to start than to run; one with more is held in too large a piece.
LEAST_ROWS, MOST_ROWS = 5_000, 1_000_000
# Sums of more tasks than this are added up on the executors first.
MOST_SUMS = 16
TOLERANCE = 1e-6
# What a block of packed rows holds, and as which kind of number.
PARTS = {
    "labels": "i4", "lengths": "i4", "held": "i4", "counts": "i4", "place": "i4", "row": "i4", "by_row": "f4", "by_feature": "f4"
}


@dataclass(frozen=True)
class LinearFit:
    """One model to fit: 'logistic' or 'svm', its penalty, and the fold whose rows it must not see."""

    loss: str
    reg: float = 0.01
    elastic_net: float = 0.0
    fold: int | None = None


@dataclass(frozen=True)
class _Scores:
    """Scores solved together: one, or one for each class of a multinomial model.

    ``positive`` is the class told from the others; None for a multinomial model.
    """

    fit: LinearFit
    positive: int | None
    count: int = 1


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks of one fold: labels, then the places of all features row by row and once more feature by feature."""
    for batch in batches:
        folds, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("fold", "label"))
        lengths = batch.column("indices").value_lengths().to_numpy(zero_copy_only=False)
        features = batch.column("indices").flatten().to_numpy(zero_copy_only=False)
        values = batch.column("values").flatten().to_numpy(zero_copy_only=False)
        fold_of_place = np.repeat(folds, lengths)
        for fold in np.unique(folds):
            rows, places = folds == fold, fold_of_place == fold
            held, place, counts = np.unique(features[places], return_inverse=True, return_counts=True)
            by_feature = np.argsort(place, kind="stable")
            row = np.repeat(np.arange(rows.sum()), lengths[rows])
            parts = (labels[rows], lengths[rows], held, counts, place, row[by_feature], values[places], values[places][by_feature])
            yield pa.RecordBatch.from_pydict(
                {"fold": pa.array([fold], pa.int32())}
                | {n: pa.array([p.astype(kind).tobytes()], pa.binary()) for (n, kind), p in zip(PARTS.items(), parts)}
            )


def _arrays(block) -> tuple:
    return block[0], *(np.frombuffer(part, kind) for part, kind in zip(block[1:], PARTS.values()))


def _sums(at: np.ndarray, weights: np.ndarray, of: np.ndarray, starts: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The sum of ``of[at] * weights`` over each stretch that begins at ``starts``; ``room`` is overwritten."""
    np.take(of, at, out=room, mode="clip")
    np.multiply(room, weights, out=room)
    return np.add.reduceat(room, starts)


def _loss(scores: np.ndarray, labels: np.ndarray, of: _Scores) -> tuple[float, np.ndarray]:
    """Summed loss, and its slope by each score of each row."""
    if of.positive is None:
        top = scores.max(0)
        total = top + np.log(np.exp(scores - top).sum(0))
        slope = np.exp(scores - total)
        own = labels, np.arange(len(labels))
        slope[own] -= 1
        return float((total - scores[own]).sum()), slope
    is_class = labels == of.positive
    if of.fit.loss == "svm":
        sign = np.where(is_class, 1.0, -1.0)
        short = 1 - sign * scores
        return float(short.clip(0).sum()), np.where(short > 0, -sign, 0.0)
    total = np.logaddexp(0, scores)
    return float((total - is_class * scores).sum()), np.exp(scores - total) - is_class


def _moments(blocks: Iterator[tuple], folds: int, width: int) -> Iterator[np.ndarray]:
    """For each fold: every feature's sum and sum of squares, and the number of rows."""
    out = np.zeros((folds, 2, width + 1))
    for fold, labels, _lengths, held, _counts, place, _row, values, _by_feature in blocks:
        for power in (0, 1):
            out[fold, power, held] += np.bincount(place, values.astype("f8") ** (power + 1), len(held))
        out[fold, 0, width] += len(labels)
    yield out


def _gradients(blocks: Iterator[tuple], asked: list[_Scores], points: np.ndarray) -> Iterator[np.ndarray]:
    """For each score: the slope by every coefficient and the intercept, and the summed loss."""
    out = np.zeros((len(points), points.shape[1] + 1))
    for fold, labels, lengths, held, counts, place, row, by_row, by_feature in blocks:
        place, row, room = place.astype(np.intp), row.astype(np.intp), np.empty(len(place))
        filled = np.flatnonzero(lengths)
        row_starts, feature_starts = (np.cumsum(n) - n for n in (lengths[filled], counts))
        at = 0
        for of in asked:
            own = range(at, at + of.count)
            at += of.count
            if of.fit.fold == fold:
                continue
            scores = np.repeat(points[own, -1:], len(labels), axis=1)
            if len(filled):
                for score, j in zip(scores, own):
                    score[filled] += _sums(place, by_row, points[j, held], row_starts, room)
            loss, slopes = _loss(scores, labels, of)
            out[own[0], -1] += loss
            for j, slope in zip(own, slopes):
                if len(filled):
                    out[j, held] += _sums(row, by_feature, slope, feature_starts, room)
                out[j, -2] += slope.sum()
    yield out


def minimum(start: np.ndarray, l1: np.ndarray, steps: int, memory: int = 10) -> Generator:
    """Limited-memory BFGS; with an ``l1`` penalty a step never crosses zero (orthant-wise).

    Yields the points to measure, is sent the loss and gradient of each without the
    ``l1`` part, and returns the best point.  It ends when twenty points in a
    row lower the loss by less than TOLERANCE of it.
    """
    x, past = start, deque(maxlen=memory)
    loss, slope = yield x
    values = deque([loss + l1 @ np.abs(x)], maxlen=21)
    for _ in range(steps):
        # The steepest slope that the penalty leaves; none where it outweighs the loss at zero.
        down = np.where(x != 0, slope + l1 * np.sign(x), np.sign(slope) * np.maximum(np.abs(slope) - l1, 0))
        if np.linalg.norm(down) <= TOLERANCE * max(1.0, np.linalg.norm(x)):
            break
        side = np.where(x != 0, np.sign(x), -np.sign(down))
        found = None
        while found is None:
            ahead = -_curved(down, past)
            ahead[(l1 > 0) & (ahead * down >= 0)] = 0
            length = 1.0 if past else 1 / max(1.0, np.linalg.norm(down))
            for _ in range(12):
                y = x + length * ahead
                y[(l1 > 0) & (np.sign(y) != side)] = 0
                loss, new_slope = yield y
                value = loss + l1 @ np.abs(y)
                best = values[-1]
                values.append(value)
                if value < best and value <= best + 1e-4 * min(0.0, down @ (y - x)):
                    found = y
                    break
                values[-1] = best
                if len(values) == values.maxlen and values[0] - best <= TOLERANCE * abs(best):
                    return x
                length /= 2
            if found is None:
                if not past:
                    return x
                past.clear()
        step, turn = found - x, new_slope - slope
        if step @ turn > 1e-10 * (turn @ turn):
            past.append((step, turn))
        x, slope = found, new_slope
        if len(values) == values.maxlen and values[0] - values[-1] <= TOLERANCE * abs(values[-1]):
            break
    return x


def _curved(slope: np.ndarray, past: deque) -> np.ndarray:
    """The slope divided by the curvature that past steps have met."""
    out, shares = slope.copy(), []
    for step, turn in reversed(past):
        shares.append(step @ out / (step @ turn))
        out -= shares[-1] * turn
    if past:
        step, turn = past[-1]
        out *= step @ turn / (turn @ turn)
    for (step, turn), share in zip(past, reversed(shares)):
        out += (share - turn @ out / (step @ turn)) * step
    return out


class LinearRows:
    """Training rows (``features``, ``label`` and perhaps a fold) packed for fitting; a context manager.

    Labels are class indices from 0 to ``classes`` - 1.
    """

    def __init__(self, rows: DataFrame, classes: int, fold_col: str | None = None):
        self.spark, self.classes = rows.sparkSession, classes
        self.context = self.spark.sparkContext
        first = rows.select("features").first()
        if first is None:
            raise ValueError("no rows to fit on")
        self.width = first["features"].size
        vector = F.unwrap_udt("features")
        # A dense vector has no indices.
        indices = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
        fold = F.col(fold_col).cast("int") if fold_col else F.lit(0)
        plain = rows.select(fold.alias("fold"), F.col("label").cast("int").alias("label"), indices.alias("indices"), vector["values"].alias("values"))
        count = rows.count()
        tasks = max(min(self.context.defaultParallelism, count // LEAST_ROWS + 1), count // MOST_ROWS + 1)
        plain = plain.coalesce(tasks) if plain.rdd.getNumPartitions() >= tasks else plain.repartition(tasks)
        schema = ", ".join(["fold int", *(f"{name} binary" for name in PARTS)])
        self.blocks = plain.mapInArrow(_pack, schema).rdd.map(_arrays).persist(StorageLevel.MEMORY_AND_DISK)
        checkpoint_root(self.spark)
        self.blocks.checkpoint()
        self.depth = 1 if tasks <= MOST_SUMS else 2

    def __enter__(self) -> LinearRows:
        folds, width = self.blocks.map(lambda b: b[0]).fold(0, max) + 1, self.width
        self.moments = self.blocks.mapPartitions(lambda b: _moments(b, folds, width)).treeReduce(np.add, self.depth)
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def fit(self, fits: list[LinearFit], max_iter: int = 100) -> list[Model]:
        """The fitted MLlib model of each fit, in order."""
        asked = [s for f in fits for s in self._scores_of(f)]
        solved = iter(self._solve(asked, max_iter))
        return [self._model(f, [next(solved) for _ in self._scores_of(f)]) for f in fits]

    def _scores_of(self, fit: LinearFit) -> list[_Scores]:
        if self.classes == 2:
            # The SVM of one class is the other's mirror image.
            return [_Scores(fit, 1)]
        if fit.loss == "svm":
            return [_Scores(fit, c) for c in range(self.classes)]
        return [_Scores(fit, None, self.classes)]

    def _scales(self, fit: LinearFit) -> tuple[float, np.ndarray, np.ndarray]:
        """Number of rows that a fit sees, and each feature's mean and one over its deviation (0 for a constant)."""
        sums, squares = self.moments[[k for k in range(len(self.moments)) if k != fit.fold]].sum(0)
        n = sums[-1]
        if not n:
            raise ValueError("no rows to fit on")
        mean = sums[:-1] / n
        spread = squares[:-1] / n - mean**2
        varies = spread > 1e-10 * squares[:-1] / n
        scale = np.zeros(self.width)
        scale[varies] = 1 / np.sqrt(spread[varies] * n / max(n - 1, 1))
        return n, mean, scale

    def _solve(self, asked: list[_Scores], max_iter: int) -> list[np.ndarray]:
        """Coefficients and intercept (last) for each of ``asked``, one row a score."""
        scales = {s.fit.fold: self._scales(s.fit) for s in asked}

        def plain(point: np.ndarray, of: _Scores) -> np.ndarray:
            """Coefficients of the features as they are, from those of centred and scaled ones."""
            _n, mean, scale = scales[of.fit.fold]
            out = point.reshape(of.count, -1).copy()
            out[:, :-1] *= scale
            out[:, -1] -= out[:, :-1] @ mean
            return out

        solvers, points, done = [], {}, {}
        for i, of in enumerate(asked):
            l1 = np.full((of.count, self.width + 1), of.fit.reg * of.fit.elastic_net)
            l1[:, -1] = 0
            solvers.append(minimum(np.zeros(l1.size), l1.ravel(), max_iter))
            points[i] = next(solvers[i])
        while points:
            moving = [asked[i] for i in points]
            sums = iter(self._measure(moving, np.concatenate([plain(p, asked[i]) for i, p in points.items()])))
            for i, point in list(points.items()):
                of = asked[i]
                n, mean, scale = scales[of.fit.fold]
                found = np.stack([next(sums) for _ in range(of.count)]) / n
                slope = found[:, :-1]
                slope[:, :-1] = (slope[:, :-1] - slope[:, -1:] * mean) * scale
                held = point.reshape(of.count, -1)[:, :-1]
                l2 = of.fit.reg * (1 - of.fit.elastic_net)
                slope[:, :-1] += l2 * held
                try:
                    points[i] = solvers[i].send((found[0, -1] + l2 / 2 * (held**2).sum(), slope.ravel()))
                except StopIteration as end:
                    done[i] = plain(end.value, of)
                    del points[i]
        return [done[i] for i in range(len(asked))]

    def _measure(self, asked: list[_Scores], points: np.ndarray) -> np.ndarray:
        sent = self.context.broadcast(points)
        try:
            return self.blocks.mapPartitions(lambda b: _gradients(b, asked, sent.value)).treeReduce(np.add, self.depth)
        finally:
            sent.destroy()

    def _model(self, fit: LinearFit, solved: list[np.ndarray]) -> Model:
        """An MLlib model with the given coefficients."""
        made = self.context._jvm.org.apache.spark.ml.classification
        if fit.loss == "logistic":
            (rows,) = solved
            parts = DenseMatrix(len(rows), self.width, rows[:, :-1].ravel(), isTransposed=True), Vectors.dense(rows[:, -1])
            parts = [_py2java(self.context, p) for p in parts]
            return LogisticRegressionModel(
                made.LogisticRegressionModel(f"LogisticRegression_{uuid.uuid4().hex[:12]}", *parts, self.classes, self.classes > 2)
            )
        svms = [
            LinearSVCModel(made.LinearSVCModel(
                f"LinearSVC_{uuid.uuid4().hex[:12]}", _py2java(self.context, Vectors.dense(row[:-1])), float(row[-1])
            ))
            for (row,) in solved
        ]
        if self.classes == 2:
            return svms[0]
        model = OneVsRestModel(svms)
        return model._set(classifier=LinearSVC(regParam=fit.reg))


def fit_linear(rows: DataFrame, fit: LinearFit, classes: int, max_iter: int = 100) -> Model:
    """One linear model fitted on all rows."""
    with LinearRows(rows, classes) as packed:
        return packed.fit([fit], max_iter)[0]
