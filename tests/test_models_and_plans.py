"""Tree models on a seeded table with a planted signal, and plan shape checks."""

from __future__ import annotations

import io
import math
import time
from contextlib import redirect_stdout

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from covercast.operators import models
from covercast.plans import features as pf
from covercast.session import side_by_side


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 600
    store = rng.integers(0, 6, n)
    dow = rng.integers(0, 7, n)
    level = np.array([5, 10, 20, 40, 80, 160])[store] * (1 + 0.3 * (dow >= 5))
    visitors = np.maximum(0, np.round(level * rng.lognormal(0, 0.1, n)))
    pdf = pd.DataFrame(
        {
            "split": ["train"] * (n - 60) + ["test"] * 60,
            "id": [f"s{i}" for i in range(n)],
            "visitors": visitors.astype(float),
            "f_store": store.astype(float),
            "f_dow": dow.astype(float),
            "f_noise": rng.normal(size=n),
        }
    )
    return spark.createDataFrame(pdf)


FEATURES = ["f_store", "f_dow", "f_noise"]


@pytest.mark.parametrize(
    "fit",
    [
        lambda t, f: models.fit_forest(t, f, models.ForestParams(num_trees=20)),
        lambda t, f: models.fit_gbt(t, f, models.BoostingParams(stages=15)),
    ],
    ids=["forest", "gbt"],
)
def test_model_beats_constant_and_forecast_is_valid(planted, fit):
    train = models.labelled(planted.where("split = 'train'"))
    test = planted.where("split = 'test'")
    model = fit(train, FEATURES)
    scored = models.predict(model, train, FEATURES, keep=("id", "label"))
    err = models.training_error(scored, "m").first()
    baseline = models.constant_mean_error(train).first().rmsle
    assert err.n_rows == train.count()
    assert math.isfinite(err.rmsle) and err.rmsle < baseline
    forecast = models.to_forecast(models.predict(model, test, FEATURES)).toPandas()
    assert len(forecast) == 60 and forecast["id"].is_unique
    assert np.isfinite(forecast["visitors"]).all() and (forecast["visitors"] >= 0).all()


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [pf.base_feature_tables, pf.extended_feature_tables, pf.reservation_features])
def test_feature_plans_have_no_cartesian_product_or_python(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(pf.visits_in_years(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "visit_date" in plan.split("PushedFilters")[1].split("\n")[0]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(pf.forecast_stores(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("visitors" not in line for line in schemas)


def test_visits_are_counted_once_for_all_statistics(spark, data_root):
    profile = pf.store_profile_extended(spark, f"{data_root}/sf0.001")
    profile.collect()
    plan = profile._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    assert sum("FileScan" in line and "visit_date" in line for line in plan.splitlines()) == 1


def test_each_small_forest_sees_its_own_share_of_the_features(spark, planted):
    names = [f"x{i}" for i in range(10)]
    train = models.labelled(planted).select("label", *[F.rand(i).alias(x) for i, x in enumerate(names)])
    model = models.fit_forest(train, names, models.ForestParams(num_trees=25, max_depth=2))
    seen, forests = model.stages[:-1:2], model.stages[1:-1:2]
    assert [f.getNumTrees for f in forests] == [9, 8, 8]
    assert all(len(set(s.getIndices())) == 9 for s in seen) and len({tuple(s.getIndices()) for s in seen}) > 1
    rows = model.transform(models.assemble(train, names)).toPandas()
    trees = sum(f.getNumTrees * rows[f.getPredictionCol()] for f in forests)
    assert np.allclose(rows["prediction"], trees / 25)


@pytest.mark.parametrize(("limit", "together"), [(100, 1), (1_000_000, 2)])
def test_fits_to_many_rows_take_turns(planted, monkeypatch, limit, together):
    monkeypatch.setattr(models, "ROWS_SIDE_BY_SIDE", limit)
    running, most = [], []

    class Slow(models.GBTRegressor):
        def fit(self, data):
            running.append(self)
            time.sleep(3)
            most.append(len(running))
            running.remove(self)

    monkeypatch.setattr(models, "GBTRegressor", Slow)
    fit = lambda: models.fit_gbt(models.labelled(planted), FEATURES)
    side_by_side(fit, fit)
    assert max(most) == together
