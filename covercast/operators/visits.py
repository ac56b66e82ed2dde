"""Visit history: which rows may serve as training targets, and checks on it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import build_id, log_target


def is_kept(visitors: Column | None = None) -> Column:
    """A visit can be a training target when visitors is known and not negative."""
    v = F.col("visitors") if visitors is None else visitors
    return v.isNotNull() & (v >= 0)


def kept_visits(visits: DataFrame) -> DataFrame:
    """Visit rows usable as targets; repeats and outliers are kept."""
    return visits.where(is_kept())


def visit_quarantine(visits: DataFrame) -> DataFrame:
    """Visit rows that cannot be targets, with ``reason`` null_visitors or
    negative_visitors. Together with ``kept_visits`` this partitions the input."""
    reason = F.when(F.col("visitors").isNull(), F.lit("null_visitors")).when(
        F.col("visitors") < 0, F.lit("negative_visitors")
    )
    return visits.select("air_store_id", "visit_date", "visitors", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def training_labels(visits: DataFrame) -> DataFrame:
    """One row per kept visit with its id and label ln(1 + visitors)."""
    return kept_visits(visits).select(
        build_id("air_store_id", "visit_date").alias("id"),
        "air_store_id",
        "visit_date",
        "visitors",
        log_target("visitors").alias("label"),
    )


def duplicate_visit_rows(visits: DataFrame) -> DataFrame:
    """Store-days present more than once, with how their visitor values differ."""
    return (
        visits.groupBy("air_store_id", "visit_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("visitors").alias("n_distinct_visitors"),
            F.sum(F.col("visitors").isNull().cast("long")).alias("n_null_visitors"),
        )
        .where(F.col("n_rows") > 1)
    )


def year_ranges(years: Iterable[int]) -> Column:
    """A predicate on ``visit_date`` equal to ``year(visit_date) IN years``,
    written as date ranges so it reaches the Parquet scan as a pushed filter."""
    ys = sorted(set(int(y) for y in years))
    if not ys:
        return F.lit(False)
    spans: list[tuple[int, int]] = []
    for y in ys:
        if spans and spans[-1][1] == y - 1:
            spans[-1] = (spans[-1][0], y)
        else:
            spans.append((y, y))
    cond = None
    for lo, hi in spans:
        c = (F.col("visit_date") >= F.lit(dt.date(lo, 1, 1))) & (
            F.col("visit_date") < F.lit(dt.date(hi + 1, 1, 1))
        )
        cond = c if cond is None else (cond | c)
    return cond


def visits_in_years(visits: DataFrame, years: Iterable[int]) -> DataFrame:
    """Visit rows dated in one of ``years``, tagged with the year; NULL
    visitors and repeats are kept."""
    return visits.where(year_ranges(years)).withColumn("year", F.year("visit_date"))
