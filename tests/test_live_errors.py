"""Live forecast errors on made-up forecasts and visits that arrive in parts, in any order."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from covercast.streaming.errors import live_forecast_errors

FORECAST, VISIT = "id string, visitors double", "air_store_id string, visit_date date, visitors long"


def test_parts_in_any_order_count_once(spark, scratch):
    first, second, third = (dt.date(2017, 4, d) for d in (1, 2, 3))

    def arrive(forecasts, visits):
        spark.createDataFrame(forecasts, FORECAST).coalesce(1).write.mode("append").parquet(f"{scratch}/forecasts")
        spark.createDataFrame(visits, VISIT).coalesce(1).write.mode("append").parquet(f"{scratch}/visits")
        folders = [f"{scratch}/{name}" for name in ("forecasts", "visits")]
        found = live_forecast_errors(spark, *folders, first, f"{scratch}/out", f"{scratch}/checkpoint", 1)
        counts = ["n_forecasts", "n_matched", "n_without_visit", "n_without_forecast"]
        return {r.visit_date: tuple(r)[1:] for r in found.select("visit_date", *counts, F.round("rmsle", 12)).collect()}

    found = arrive([("air_a_2017-04-03", 3.0)], [("air_a", second, 7), ("air_a", first, 1), ("air_b", second, None), ("air_c", second, -1)])
    assert found == {second: (0, 0, 0, 1, None), third: (1, 0, 1, 0, None)}
    # The forecast comes after its visit, which repeats.
    found = arrive([("air_a_2017-04-02", 3.0), ("air_b_2017-04-02", 0.0)], [("air_a", second, 7), ("air_d", third, 0)])
    assert found == {second: (2, 2, 1, 0, round(math.log(2), 12)), third: (1, 0, 1, 1, None)}
    assert arrive([], []) == found
