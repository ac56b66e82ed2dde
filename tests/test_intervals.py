"""Bounds of forecasts, on made-up errors and on the stored history."""

import math

import numpy as np
import pytest

from covercast.operators import profile, stats
from covercast.sources.tables import load_inputs


def test_profiles_of_stores_that_were_not_requested(spark, data_root):
    inp = load_inputs(spark, f"{data_root}/sf0.001")
    asked = inp.sample_submission.orderBy("id").limit(39)
    known = profile.known_store_profile(inp.air_visit_data, inp.air_store_info, asked)
    base = profile.store_profile_base(inp.air_visit_data, inp.air_store_info, asked)
    assert base.select(known.columns).exceptAll(known).isEmpty()
    means = stats.weekday_visit_stats(inp.air_visit_data, prefix="week_")
    assert means.exceptAll(known.select(means.columns)).isEmpty()
