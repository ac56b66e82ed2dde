"""The forecast request and the per-store profiles built for it.

A profile row exists for each requested store and weekday (the store-by-
weekday grid), whether or not the store has history; statistics of absent
groups stay NULL. Profiles cover requested stores only: a store seen only in
the history contributes training rows but no profile.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import calendar_parts, checked_store_of_id, date_of_id
from covercast.operators.encoding import calendar_codes, genre_area_codes
from covercast.operators.stats import counted_stats, visit_counts, weekday_visit_stats, yearly_visit_stats_wide
from covercast.schemas import DEFAULT_YEARS


def forecast_stores(sample_submission: DataFrame) -> DataFrame:
    """Distinct requested stores with the number of requested days each."""
    return sample_submission.groupBy(checked_store_of_id("id").alias("air_store_id")).agg(
        F.count(F.lit(1)).alias("n_ids")
    )


def requested_stores(sample_submission: DataFrame) -> DataFrame:
    return forecast_stores(sample_submission).select("air_store_id")


def store_weekday_grid(sample_submission: DataFrame) -> DataFrame:
    """Seven rows, dow 0 (Monday) to 6, for every requested store."""
    return requested_stores(sample_submission).select(
        "air_store_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow")
    )


def store_weekday_profile(visits: DataFrame, sample_submission: DataFrame) -> DataFrame:
    """The grid with the five weekday statistics (``week_`` prefix)."""
    stats = weekday_visit_stats(visits, prefix="week_")
    return store_weekday_grid(sample_submission).join(stats, ["air_store_id", "dow"], "left")


def split_request(sample_submission: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requested ids split into store and date (failing on malformed ids);
    columns named in ``keep`` are carried along."""
    return sample_submission.select(
        "id",
        checked_store_of_id("id").alias("air_store_id"),
        date_of_id("id").alias("visit_date"),
        *keep,
    )


def request_rows(sample_submission: DataFrame, date_info: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Requested ids split into store and date, with calendar parts, weekday
    code and holiday flag (NULL when the date is not in the calendar).
    Columns named in ``keep`` are carried along from the request."""
    split = split_request(sample_submission, keep)
    parts = calendar_parts("visit_date")
    return split.select("*", *[c.alias(n) for n, c in parts.items()]).join(
        calendar_codes(date_info), "visit_date", "left"
    ).select("id", "air_store_id", "visit_date", "dow", "year", "month", "day_of_week", "holiday_flg", *keep)


def _with_attributes(profile: DataFrame, store_info: DataFrame, sample_submission: DataFrame) -> DataFrame:
    codes = genre_area_codes(store_info, requested_stores(sample_submission))
    coords = store_info.select("air_store_id", "latitude", "longitude")
    return profile.join(codes, "air_store_id", "left").join(coords, "air_store_id", "left")


def store_profile_base(visits: DataFrame, store_info: DataFrame, sample_submission: DataFrame) -> DataFrame:
    """Weekday statistics, genre and area codes and coordinates per requested
    store and weekday; missing parts stay NULL."""
    return _with_attributes(store_weekday_profile(visits, sample_submission), store_info, sample_submission)


def known_store_profile(visits: DataFrame, store_info: DataFrame, sample_submission: DataFrame) -> DataFrame:
    """``store_profile_base`` for every store that any of the inputs names, not only requested ones.

    Codes are those of the requested stores' profiles; a name that none of them has gets no code."""
    requested = requested_stores(sample_submission)
    known = requested.union(visits.select("air_store_id")).union(store_info.select("air_store_id")).distinct()
    grid = known.select("air_store_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow"))
    return (
        grid.join(weekday_visit_stats(visits, prefix="week_"), ["air_store_id", "dow"], "left")
        .join(genre_area_codes(store_info, requested, known), "air_store_id", "left")
        .join(store_info.select("air_store_id", "latitude", "longitude"), "air_store_id", "left")
    )


def store_profile_extended(
    visits: DataFrame,
    store_info: DataFrame,
    sample_submission: DataFrame,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """The base profile widened with the store's overall statistics (``all_``)
    and per-year statistics (``<year>_``), repeated on its seven rows.

    All statistics come from one count of the visits, which Spark computes once."""
    counts = visit_counts(visits)
    yearly = [column for y in years for column in counted_stats(f"{y}_", among=F.col("year") == y)]
    profile = (
        store_weekday_grid(sample_submission)
        .join(counts.groupBy("air_store_id", "dow").agg(*counted_stats("week_")), ["air_store_id", "dow"], "left")
        .join(counts.groupBy("air_store_id").agg(*counted_stats("all_"), *yearly), "air_store_id", "left")
    )
    return _with_attributes(profile, store_info, sample_submission)


def yearly_visit_stats(visits: DataFrame, sample_submission: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """One wide row of per-year statistics for every requested store."""
    return requested_stores(sample_submission).join(yearly_visit_stats_wide(visits, years), "air_store_id", "left")


def request_store_coverage(
    visits: DataFrame, store_info: DataFrame, relation: DataFrame, sample_submission: DataFrame
) -> DataFrame:
    """Per requested store: kept visits, whether it has attributes, how many
    booking-site twins, and on how many distinct weekdays it has kept visits."""
    from covercast.operators.visits import kept_visits

    history = kept_visits(visits).groupBy("air_store_id").agg(
        F.count(F.lit(1)).alias("n_kept_visits"),
        F.count_distinct(F.weekday("visit_date")).cast("int").alias("n_weekdays_seen"),
    )
    info = store_info.select("air_store_id", F.lit(True).alias("has_info"))
    twins = relation.groupBy("air_store_id").agg(F.count(F.lit(1)).alias("n_twins"))
    return (
        requested_stores(sample_submission)
        .join(history, "air_store_id", "left")
        .join(info, "air_store_id", "left")
        .join(twins, "air_store_id", "left")
        .select(
            "air_store_id",
            F.coalesce("n_kept_visits", F.lit(0).cast("long")).alias("n_kept_visits"),
            F.coalesce("has_info", F.lit(False)).alias("has_info"),
            F.coalesce("n_twins", F.lit(0).cast("long")).alias("n_twins"),
            F.coalesce("n_weekdays_seen", F.lit(0)).alias("n_weekdays_seen"),
        )
    )
