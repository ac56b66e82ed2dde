"""Visitor statistics of a store as they stood before each day.

Visits are first counted by store, day and number of visitors. Running
statistics go over these counts, so the state of a store with a third of all
visits grows with its days and distinct numbers, not with its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covercast.functions.columns import build_id
from covercast.operators.profile import split_request
from covercast.operators.visits import kept_visits
from covercast.schemas import STAT_SUFFIXES

DAY = ["air_store_id", "visit_date"]


def past_only_stats(visits: DataFrame, sample_submission: DataFrame) -> DataFrame:
    """Every kept visit (``train``) and requested store-day (``test``) with the
    five statistics of its store's kept visits on earlier dates: ``week_`` over
    the same weekday, ``all_`` over all days. NULL without earlier visits."""
    kept = kept_visits(visits)
    rows = kept.select(F.lit("train").alias("split"), build_id(*DAY).alias("id"), *DAY).unionByName(
        split_request(sample_submission).select(F.lit("test").alias("split"), "id", *DAY)
    )
    counted = kept.groupBy(*DAY, "visitors").agg(F.count(F.lit(1)).alias("n"))
    asked = split_request(sample_submission).select(*DAY).distinct()
    days = counted.unionByName(asked, allowMissingColumns=True).withColumns(
        {"dow": F.weekday("visit_date"), "day": F.unix_date("visit_date")}
    )
    stats = {}
    for prefix, keys in (("week_", ["air_store_id", "dow"]), ("all_", ["air_store_id"])):
        earlier = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        n = F.sum("n").over(earlier)
        values = (
            F.min("visitors").over(earlier),
            F.sum(F.col("visitors") * F.col("n")).over(earlier) / n,
            F.percentile("visitors", 0.5, F.coalesce("n", F.lit(1))).over(earlier),
            F.max("visitors").over(earlier),
            n,
        )
        stats |= {f"{prefix}{suffix}": value for suffix, value in zip(STAT_SUFFIXES, values, strict=True)}
    # All rows of a day have the same earlier visits.
    by_day = days.select(*DAY, *[c.alias(name) for name, c in stats.items()]).dropDuplicates(DAY)
    return rows.join(by_day, DAY, "left").select("split", "id", *DAY, *stats)
