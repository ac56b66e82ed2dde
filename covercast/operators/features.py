"""Feature rows: one per kept visit (``split`` train) and one per requested
store-day (``split`` test), enriched from the calendar, the store profile and
both booking channels, then filled.

Train and test rows go through the same plan as one DataFrame tagged by
``split``, so every enrichment is joined once. Order of the steps matters:
cross-channel totals are formed before the fill, so a store-day missing a
channel gets -1 totals, never a total that treats the channel as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import build_id, calendar_parts
from covercast.operators.encoding import calendar_codes
from covercast.operators.profile import split_request
from covercast.operators.reservations import both_channel_rollups
from covercast.operators.visits import kept_visits

FILL_VALUE = -1


def _keyed_history(visits: DataFrame) -> DataFrame:
    parts = calendar_parts("visit_date")
    return kept_visits(visits).select(
        build_id("air_store_id", "visit_date").alias("id"),
        "air_store_id",
        "visit_date",
        "visitors",
        *[c.alias(n) for n, c in parts.items()],
    )


def history_rows(visits: DataFrame, date_info: DataFrame) -> DataFrame:
    """Kept visits as keyed rows with calendar parts, weekday code and holiday flag."""
    return _keyed_history(visits).join(calendar_codes(date_info), "visit_date", "left").select(
        "id", "air_store_id", "visit_date", "visitors", "dow", "year", "month", "day_of_week", "holiday_flg"
    )


def keyed_rows(visits: DataFrame, sample_submission: DataFrame) -> DataFrame:
    """History rows (``train``) and request rows (``test``, visitors as given)
    in one DataFrame, visitors as double."""
    cols = ["split", "id", "air_store_id", "visit_date", "visitors", "dow", "year", "month"]
    train = _keyed_history(visits).select(
        F.lit("train").alias("split"), "*"
    ).withColumn("visitors", F.col("visitors").cast("double")).select(*cols)
    parts = calendar_parts("visit_date")
    test = split_request(sample_submission, keep=("visitors",)).select(
        F.lit("test").alias("split"), "id", "air_store_id", "visit_date",
        F.col("visitors").cast("double").alias("visitors"),
        *[c.alias(n) for n, c in parts.items()],
    )
    return train.unionByName(test)


def train_test_rows(visits: DataFrame, sample_submission: DataFrame, date_info: DataFrame) -> DataFrame:
    """``keyed_rows`` with the calendar's weekday code and holiday flag."""
    rows = keyed_rows(visits, sample_submission)
    return rows.join(calendar_codes(date_info), "visit_date", "left").select(*rows.columns, "day_of_week", "holiday_flg")


def add_reservation_totals(df: DataFrame) -> DataFrame:
    """Cross-channel totals, NULL unless both channels have the store-day."""
    return df.withColumns(
        {
            "total_reserv_sum": F.col("rv1_x") + F.col("rv1_y"),
            "total_reserv_mean": (F.col("rv2_x") + F.col("rv2_y")) / 2,
            "total_reserv_dt_diff_mean": (F.col("rs2_x") + F.col("rs2_y")) / 2,
        }
    )


def attach_reservations(rows: DataFrame, air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Both channels' roll-ups for each row's (store, visit_date), plus totals."""
    rollups = both_channel_rollups(air_reserve, hpg_reserve, relation)
    return add_reservation_totals(rows.join(rollups, ["air_store_id", "visit_date"], "left"))


def fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every feature as double with NULL replaced by -1; key columns as they are."""
    keys = ["split", "id", "air_store_id", "visit_date", "visitors"]
    return df.select(
        *keys,
        *[F.coalesce(F.col(f).cast("double"), F.lit(float(FILL_VALUE))).alias(f) for f in features],
    )


def joined_features(
    rows: DataFrame, profile: DataFrame, air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame
) -> DataFrame:
    """Rows ⟕ reservations on (store, date) ⟕ profile on (store, dow), missing features NULL.

    The profile is by far the widest, so it comes last: no exchange of the rows carries its columns."""
    return attach_reservations(rows, air_reserve, hpg_reserve, relation).join(profile, ["air_store_id", "dow"], "left")
