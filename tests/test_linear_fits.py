"""Linear models fitted together, against MLlib's solvers and over several folds."""

import numpy as np
import pytest
from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.linalg import Vectors

from revsense.operators import models as M
from revsense.operators.linear_fits import LinearFit, LinearRows, fit_linear
from revsense.operators.tuning import Candidate, cross_validate


@pytest.fixture(scope="module")
def rows(spark):
    """Noisy labels of three classes; one feature never varies and some rows have no features."""
    draw = np.random.default_rng(7)
    out = []
    for i in range(300):
        held = {int(f): float(draw.integers(1, 4)) for f in draw.choice(8, draw.integers(0, 5), replace=False)}
        score = held.get(0, 0) - held.get(1, 0) + draw.normal()
        out.append((i % 3, float(score > 0), float((score > 0.5) + (score > -0.5)), Vectors.sparse(10, held | {9: 1.0} if i % 10 else {9: 1.0})))
    return spark.createDataFrame(out, ["fold", "label", "of_three", "features"]).persist()


def test_models_equal_those_of_separate_fits_without_their_fold(spark, rows):
    fits = [LinearFit("logistic", 0.01, 0.0, 1), LinearFit("logistic", 0.05, 0.5, 2), LinearFit("logistic", 0.1), LinearFit("svm", 0.1, fold=0)]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("fits", "fits")
    with LinearRows(rows, 2, "fold") as packed:
        *logistic, svm = packed.fit(fits)
    together = len(jobs.getJobIdsForGroup("fits"))
    spark.sparkContext.setJobGroup("other", "other")
    for fit, got in zip(fits, logistic):
        want = M.logistic(fit.reg, fit.elastic_net).fit(rows.where(f"fold <> {-1 if fit.fold is None else fit.fold}"))
        assert np.allclose(got.coefficients.toArray(), want.coefficients.toArray(), atol=0.01)
        assert abs(got.intercept - want.intercept) < 0.02
    seen = rows.where("fold <> 0")
    want = M.predict_linear_svm(M.predict_linear_svm(seen, svm, "got"), M.linear_svm(0.1).fit(seen), "want")
    assert want.where("got = want").count() > 0.97 * seen.count()
    # All fits share each pass over the rows: one after the other they would take several hundred jobs.
    assert together < 200


def test_passes_do_not_carry_the_plan_of_the_rows(rows):
    with LinearRows(rows, 2, "fold") as packed:
        assert packed.blocks.isCheckpointed()
        assert b"SQLExecutionRDD" not in packed.blocks.toDebugString()


def test_several_classes(spark, rows, tmp_path):
    three = rows.drop("label").withColumnRenamed("of_three", "label")
    got = fit_linear(three, LinearFit("logistic", 0.01), 3)
    want = M.logistic(0.01).fit(three)
    assert np.allclose(got.coefficientMatrix.toArray(), want.coefficientMatrix.toArray(), atol=0.02)
    svm = fit_linear(three, LinearFit("svm", 0.01), 3)
    svm.write().save(str(tmp_path / "svm"))
    again = OneVsRestModel.load(str(tmp_path / "svm"))
    both = M.predict_svm(M.predict_svm(three, svm, "before"), again, "after")
    assert both.where("before = after").count() == 300 and both.where("before = label").count() > 150


def test_tuning_fits_the_final_models_in_the_passes_of_the_folds(rows):
    points = LinearFit("logistic", 0.01), LinearFit("logistic", 0.1)
    asked = []
    with LinearRows(rows, 2, "fold") as packed:

        def fit(fits):
            asked.append(len(fits))
            return packed.fit(fits)

        scores, fitted = cross_validate(rows, [Candidate("logistic", M.predict_logistic, points)], 3, fit_linear=fit)
    assert asked == [8] and len(scores["logistic"]) == 6
    for i, point in enumerate(points):
        want = fit_linear(rows, point, 2)
        assert np.allclose(fitted["logistic", i].coefficients.toArray(), want.coefficients.toArray(), atol=1e-6)
