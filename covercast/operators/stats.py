"""Visitor statistics per group: min, mean, exact median, max and count.

All five come out of one aggregation (one shuffle). The exact median is
Spark's ``median``: its partial state is a map from distinct value to count,
so a store holding a large share of the rows is combined map-side and its
state grows with distinct visitor counts, not with rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import weekday_monday0
from covercast.operators.visits import kept_visits, year_ranges

# Relative rank error of the approximate median is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def five_stats(value: Column, prefix: str, approx_median: bool = False) -> list[Column]:
    """The five statistics of ``value`` as aggregate columns named
    ``<prefix>min_visitors`` ... ``<prefix>count_observations``.

    The count is NULL, not 0, when no row of the group has a value, so a
    conditional aggregate over an absent year reads like a missing join."""
    median = (
        F.percentile_approx(value, 0.5, APPROX_ACCURACY).cast("double")
        if approx_median
        else F.median(value)
    )
    n = F.count(value)
    return [
        F.min(value).alias(f"{prefix}min_visitors"),
        F.avg(value).alias(f"{prefix}mean_visitors"),
        median.alias(f"{prefix}median_visitors"),
        F.max(value).alias(f"{prefix}max_visitors"),
        F.when(n > 0, n).alias(f"{prefix}count_observations"),
    ]


def group_stats(
    visits: DataFrame, keys: Sequence[str | Column], prefix: str, approx_median: bool = False
) -> DataFrame:
    """Five statistics of kept visitors per group of ``keys``."""
    return kept_visits(visits).groupBy(*keys).agg(
        *five_stats(F.col("visitors"), prefix, approx_median)
    )


def visit_counts(visits: DataFrame) -> DataFrame:
    """Kept visits counted by store, ``dow``, ``year`` and ``visitors``: all that any set of statistics needs.

    A join on these keys would drop NULL keys itself, but each in its own way, and
    Spark shares the count among joins only if their filters are the same."""
    return kept_visits(visits).groupBy(
        "air_store_id", weekday_monday0("visit_date").alias("dow"), F.year("visit_date").alias("year"), "visitors"
    ).agg(F.count(F.lit(1)).alias("n")).where("air_store_id IS NOT NULL AND dow IS NOT NULL")


def counted_stats(prefix: str, among: Column | None = None) -> list[Column]:
    """As ``five_stats``, from ``visit_counts`` (those where ``among`` holds)."""
    value, n = F.col("visitors"), F.col("n")
    if among is not None:
        value, n = F.when(among, value), F.when(among, n)
    return [
        F.min(value).alias(f"{prefix}min_visitors"),
        (F.sum(value * n) / F.sum(n)).alias(f"{prefix}mean_visitors"),
        F.percentile(value, 0.5, F.col("n")).alias(f"{prefix}median_visitors"),
        F.max(value).alias(f"{prefix}max_visitors"),
        F.sum(n).alias(f"{prefix}count_observations"),
    ]


def weekday_visit_stats(visits: DataFrame, prefix: str = "", approx_median: bool = False) -> DataFrame:
    """Statistics per store and Monday-first weekday, over every store in the history."""
    return group_stats(
        visits, ["air_store_id", weekday_monday0("visit_date").alias("dow")], prefix, approx_median
    )


def store_visit_stats(visits: DataFrame, prefix: str = "all_") -> DataFrame:
    """Statistics per store over its whole kept history."""
    return group_stats(visits, ["air_store_id"], prefix)


def yearly_visit_stats_wide(visits: DataFrame, years: Iterable[int]) -> DataFrame:
    """Per store, the five statistics of each listed year side by side
    (``<year>_min_visitors`` ...). One aggregation over visits whose date falls
    in the listed years; the date-range filter reaches the scan. A year with
    no kept visit leaves its five columns NULL."""
    ys = [int(y) for y in years]
    year = F.year("visit_date")
    aggs: list[Column] = []
    for y in ys:
        aggs += five_stats(F.when(year == y, F.col("visitors")), f"{y}_")
    return kept_visits(visits).where(year_ranges(ys)).groupBy("air_store_id").agg(*aggs)
