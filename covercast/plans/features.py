"""Feature-table jobs and the building-block queries they are made of.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the input tables. Jobs that write a table take an optional
``out_dir`` (by default a fresh folder inside the shared folder) and return
what was written; all others return a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.operators import drift, encoding, features, history, profile, reservations, stats, visits
from covercast.schemas import DEFAULT_YEARS, base_feature_names, extended_feature_names
from covercast.session import new_run_dir, stored
from covercast.sources.tables import Inputs, load_inputs, read_table


# ---------------------------------------------------------------- feature tables

def base_features(inp: Inputs) -> DataFrame:
    """The 25-feature train and test rows, tagged by ``split``."""
    rows = features.train_test_rows(inp.air_visit_data, inp.sample_submission, inp.date_info)
    prof = profile.store_profile_base(inp.air_visit_data, inp.air_store_info, inp.sample_submission)
    joined = features.joined_features(rows, prof, inp.air_reserve, inp.hpg_reserve, inp.store_id_relation)
    return features.fill_features(joined, base_feature_names())


def unfilled_extended_features(inp: Inputs, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The base rows with overall and per-year store statistics, missing features NULL."""
    rows = features.train_test_rows(inp.air_visit_data, inp.sample_submission, inp.date_info)
    prof = profile.store_profile_extended(inp.air_visit_data, inp.air_store_info, inp.sample_submission, years)
    return features.joined_features(rows, prof, inp.air_reserve, inp.hpg_reserve, inp.store_id_relation)


def extended_features(inp: Inputs, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """``unfilled_extended_features`` with missing values filled (40 features for two years)."""
    years = tuple(years)
    return features.fill_features(unfilled_extended_features(inp, years), extended_feature_names(years))


def feature_drift_report(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """How each extended feature differs between training rows and rows to forecast."""
    years = tuple(years)
    table = unfilled_extended_features(load_inputs(spark, root), years)
    names = extended_feature_names(years)
    return drift.feature_drift(stored(table.select("split", *names), "unfilled-features"), names)


def past_only_visit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Every training and request row with its store's visitor statistics from earlier dates only."""
    return history.past_only_stats(read_table(spark, root, "air_visit_data"), read_table(spark, root, "sample_submission"))


def _stored(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``df`` as Parquet and return the stored rows, columns in their order."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def base_feature_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the base train and test tables (``split=train``, ``split=test``)."""
    path = out_dir or new_run_dir(spark, "base_feature_tables")
    return _stored(base_features(load_inputs(spark, root)), path, "split")


def extended_feature_tables(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS,
                            out_dir: str | None = None) -> DataFrame:
    """Write the extended train and test tables (``split=train``, ``split=test``)."""
    path = out_dir or new_run_dir(spark, "extended_feature_tables")
    return _stored(extended_features(load_inputs(spark, root), years), path, "split")


# ---------------------------------------------------------------- visits

def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return visits.training_labels(read_table(spark, root, "air_visit_data"))


def visit_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the visit rows that can't be training targets to a table of their own."""
    path = out_dir or new_run_dir(spark, "visit_quarantine")
    return _stored(visits.visit_quarantine(read_table(spark, root, "air_visit_data")), path)


def duplicate_visit_rows(spark: SparkSession, root: str) -> DataFrame:
    return visits.duplicate_visit_rows(read_table(spark, root, "air_visit_data"))


def visits_in_years(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    return visits.visits_in_years(read_table(spark, root, "air_visit_data"), years)


def history_calendar_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.history_rows(read_table(spark, root, "air_visit_data"), read_table(spark, root, "date_info"))


# ---------------------------------------------------------------- statistics

def weekday_visit_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.weekday_visit_stats(read_table(spark, root, "air_visit_data"))


def weekday_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.weekday_visit_stats(read_table(spark, root, "air_visit_data"), approx_median=True)


def store_visit_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.store_visit_stats(read_table(spark, root, "air_visit_data"))


def yearly_visit_stats(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    return profile.yearly_visit_stats(
        read_table(spark, root, "air_visit_data"), read_table(spark, root, "sample_submission"), years
    )


# ---------------------------------------------------------------- request and profiles

def forecast_stores(spark: SparkSession, root: str) -> DataFrame:
    return profile.forecast_stores(read_table(spark, root, "sample_submission"))


def store_weekday_grid(spark: SparkSession, root: str) -> DataFrame:
    return profile.store_weekday_grid(read_table(spark, root, "sample_submission"))


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.store_weekday_profile(
        read_table(spark, root, "air_visit_data"), read_table(spark, root, "sample_submission")
    )


def forecast_request_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.request_rows(read_table(spark, root, "sample_submission"), read_table(spark, root, "date_info"))


def calendar_codes(spark: SparkSession, root: str) -> DataFrame:
    return encoding.calendar_codes(read_table(spark, root, "date_info"))


def genre_area_codes(spark: SparkSession, root: str) -> DataFrame:
    return encoding.genre_area_codes(
        read_table(spark, root, "air_store_info"),
        profile.requested_stores(read_table(spark, root, "sample_submission")),
    )


def store_profile_base(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return profile.store_profile_base(inp.air_visit_data, inp.air_store_info, inp.sample_submission)


def store_profile_extended(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    inp = load_inputs(spark, root)
    return profile.store_profile_extended(inp.air_visit_data, inp.air_store_info, inp.sample_submission, years)


def request_store_coverage(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return profile.request_store_coverage(
        inp.air_visit_data, inp.air_store_info, inp.store_id_relation, inp.sample_submission
    )


# ---------------------------------------------------------------- reservations

def reservation_lead_days(spark: SparkSession, root: str) -> DataFrame:
    return reservations.reservation_lead_days(read_table(spark, root, "air_reserve"), read_table(spark, root, "hpg_reserve"))


def hpg_reservations_mapped(spark: SparkSession, root: str) -> DataFrame:
    return reservations.map_hpg_to_air(read_table(spark, root, "hpg_reserve"), read_table(spark, root, "store_id_relation"))


def air_reservation_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reservations.air_reservation_rollup(read_table(spark, root, "air_reserve"))


def hpg_reservation_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reservations.hpg_reservation_rollup(read_table(spark, root, "hpg_reserve"), read_table(spark, root, "store_id_relation"))


def dropped_reservations(spark: SparkSession, root: str) -> DataFrame:
    inp = load_inputs(spark, root)
    return reservations.dropped_reservations(inp.air_reserve, inp.hpg_reserve, inp.store_id_relation)


def reservation_features(spark: SparkSession, root: str) -> DataFrame:
    """Both channels' roll-ups and totals on every train and test row, unfilled."""
    inp = load_inputs(spark, root)
    rows = features.keyed_rows(inp.air_visit_data, inp.sample_submission)
    enriched = features.attach_reservations(rows, inp.air_reserve, inp.hpg_reserve, inp.store_id_relation)
    return enriched.select(
        "split", "id", "rs1_x", "rv1_x", "rs2_x", "rv2_x", "rs1_y", "rv1_y", "rs2_y", "rv2_y",
        "total_reserv_sum", "total_reserv_mean", "total_reserv_dt_diff_mean",
    )


def reservation_channel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Train and test rows counted by which channels booked that store-day;
    all eight (split, coverage) combinations appear, zero counts included."""
    res = reservation_features(spark, root)
    x, y = F.col("rs1_x").isNotNull(), F.col("rs1_y").isNotNull()
    coverage = (
        F.when(x & y, "both").when(x, "air_only").when(y, "hpg_only").otherwise("neither")
    )
    counts = res.groupBy("split", coverage.alias("coverage")).agg(F.count(F.lit(1)).alias("n_rows"))
    combos = (
        res.sparkSession.range(1)
        .select(F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
        .select("split", F.explode(F.array(*[F.lit(c) for c in ("both", "air_only", "hpg_only", "neither")])).alias("coverage"))
    )
    return combos.join(F.broadcast(counts), ["split", "coverage"], "left").select(
        "split", "coverage", F.coalesce("n_rows", F.lit(0).cast("long")).alias("n_rows")
    )
