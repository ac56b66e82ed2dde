"""A store's visits as a series over its open days: smoothing, and lasting changes of level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import log_target
from covercast.operators.visits import kept_visits


def daily_levels(visits: DataFrame) -> DataFrame:
    """Per store and date with kept visits: ``y``, the mean of ln(1 + visitors), the visitors' sum and the number of rows."""
    return kept_visits(visits).groupBy("air_store_id", "visit_date").agg(
        F.avg(log_target("visitors")).alias("y"), F.sum("visitors").alias("visitors"), F.count("*").alias("n_rows")
    )


def smoothed_levels(visits: DataFrame, level_share: float = 0.1, weekday_share: float = 0.1) -> DataFrame:
    """``level`` and seven weekday ``offsets`` of every store after its last visit.

    They follow the store's days in order: of each day's error, ``level_share`` is added to the level and
    ``weekday_share`` to the weekday's offset. A series has at most one entry a day, so it fits in a row."""
    day = F.struct("visit_date", F.weekday("visit_date").alias("dow"), "y")
    series = daily_levels(visits).groupBy("air_store_id").agg(F.array_sort(F.collect_list(day)).alias("days"))
    start = F.struct(F.col("days")[0]["y"].alias("level"), F.array(*[F.lit(0.0)] * 7).alias("offsets"))

    def after(state, day):
        error = day["y"] - state["level"] - F.get(state["offsets"], day["dow"])
        moved = lambda offset, dow: F.when(dow == day["dow"], offset + weekday_share * error).otherwise(offset)
        return F.struct((state["level"] + level_share * error).alias("level"), F.transform(state["offsets"], moved).alias("offsets"))

    return series.select("air_store_id", F.aggregate("days", start, after).alias("state")).select("air_store_id", "state.*")


def best_cuts(values: np.ndarray, least_days: int, penalty: float) -> list[int]:
    """Where to cut ``values`` into segments of ``least_days`` or more, by dynamic programming from the end.

    The cuts give the least total of squared distances from the segments' means plus ``penalty`` a segment. Of
    totals within 1e-9, fewer segments win, then the earlier cut."""
    n = len(values)
    if n < 2 * least_days:
        return []
    sums, squares = (np.insert(np.cumsum(x), 0, 0.0) for x in (values, values * values))
    total, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[n] = 0.0
    for i in range(n - least_days, -1, -1):
        ends = np.arange(i + least_days, n + 1)
        inside = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        all_ = np.maximum(inside, 0.0) + penalty + total[ends]
        equal = ends[all_ <= all_.min() + 1e-9]
        end = equal[np.argmin(count[equal])]
        total[i], count[i], following[i] = all_[end - i - least_days], count[end] + 1, end
    cuts, at = [], following[0]
    while at < n:
        cuts.append(int(at))
        at = following[at]
    return cuts


SEGMENTS = (
    "air_store_id string, segment int, first_date date, last_date date, n_days long, mean_visitors double, shift double"
)


def level_shifts(visits: DataFrame, least_days: int = 28, penalty: float = 3.0) -> DataFrame:
    """Segments of every store's history between which its usual number of visitors changed lastingly.

    Weekday patterns are taken out first. ``shift`` is the change of the mean log level from the segment before.
    Visits are summed per day first, so a group holds at most one row a day."""

    def segments(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("visit_date", ignore_index=True)
        weekday = pd.to_datetime(days["visit_date"]).dt.weekday
        values = (days["y"] - days["y"].groupby(weekday).transform("mean")).to_numpy()
        segment = np.searchsorted(best_cuts(values, least_days, penalty), np.arange(len(days)), "right") + 1
        found = days.assign(value=values, segment=segment).groupby("segment", as_index=False).agg(
            air_store_id=("air_store_id", "first"), first_date=("visit_date", "first"), last_date=("visit_date", "last"),
            n_days=("y", "size"), visitors=("visitors", "sum"), n_rows=("n_rows", "sum"), level=("value", "mean"),
        )
        found["mean_visitors"] = found["visitors"] / found["n_rows"]
        found["shift"] = found["level"].diff()
        return found[[field.split()[0] for field in SEGMENTS.split(", ")]]

    return daily_levels(visits).groupBy("air_store_id").applyInPandas(segments, SEGMENTS)
