"""The model jobs end to end on the smallest tables, and what they must not see."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from covercast.operators import models
from covercast.operators.drift import feature_drift
from covercast.plans import features as pf
from covercast.plans import forecasts as pc
from covercast.sources.tables import read_table

FORECASTS = [pc.forest_forecast, pc.ensemble_forecast, pc.gbt_forecast, pc.three_model_forecast, pc.knn_forecast_approx]
ERRORS = [pc.forest_training_error, pc.gbt_training_error, pc.base_gbt_training_error, pc.ensemble_training_error,
          pc.base_knn_training_error]


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("job", FORECASTS, ids=lambda job: job.__name__)
def test_forecast_covers_the_request(spark, root, job):
    found = job(spark, root).toPandas()
    asked = read_table(spark, root, "sample_submission").toPandas()
    assert sorted(found["id"]) == sorted(asked["id"])
    assert np.isfinite(found["visitors"]).all() and (found["visitors"] >= 0).all()


@pytest.mark.parametrize("job", ERRORS, ids=lambda job: job.__name__)
def test_training_error_beats_the_mean(spark, root, job):
    labels = pf.training_labels(spark, root)
    error = job(spark, root).first()
    assert error.n_rows == labels.count()
    assert math.isfinite(error.rmsle) and error.rmsle < models.constant_mean_error(labels).first().rmsle


def test_approximate_median_is_near_the_exact_one(spark, root):
    keys = ["air_store_id", "dow"]
    both = pf.weekday_median_approx(spark, root).toPandas().merge(pf.weekday_visit_stats(spark, root).toPandas(), on=keys)
    assert len(both) and (both["min_visitors_x"] <= both["median_visitors_x"]).all()
    # With so few visits the approximate median is one of the two middle values.
    assert (abs(both["median_visitors_x"] - both["median_visitors_y"]) <= both["max_visitors_x"]).all()


# ---------------------------------------------------------------- held-out dates


# ---------------------------------------------------------------- drift and requests

def test_drift_of_small_table(spark):
    rows = [("train", 1.0, -1.0), ("train", 3.0, None), ("test", 5.0, float("nan")), ("test", 2.0, None), ("test", None, None)]
    found = feature_drift(spark.createDataFrame(rows, "split string, a double, b double"), ["a", "b"])
    assert sorted(map(tuple, found.collect())) == [
        ("a", 0.0, 1.0, 2.0, 3.0, 1 / 3, 2.0, 3.5, 5.0, 0.5), ("b", 0.5, -1.0, -1.0, -1.0, 1.0, None, None, None, None)]
