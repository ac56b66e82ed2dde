"""Fixed schemas of the eight inputs and of the feature tables.

Inputs are bound by column name, never by position, and each column must
carry exactly the declared type (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
DATE = T.DateType()
LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "air_visit_data": _schema(
        ("air_store_id", STRING), ("visit_date", DATE), ("visitors", LONG)
    ),
    "air_reserve": _schema(
        ("air_store_id", STRING),
        ("visit_datetime", TS),
        ("reserve_datetime", TS),
        ("reserve_visitors", LONG),
    ),
    "hpg_reserve": _schema(
        ("hpg_store_id", STRING),
        ("visit_datetime", TS),
        ("reserve_datetime", TS),
        ("reserve_visitors", LONG),
    ),
    "air_store_info": _schema(
        ("air_store_id", STRING),
        ("air_genre_name", STRING),
        ("air_area_name", STRING),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
    ),
    "hpg_store_info": _schema(
        ("hpg_store_id", STRING),
        ("hpg_genre_name", STRING),
        ("hpg_area_name", STRING),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
    ),
    "store_id_relation": _schema(("air_store_id", STRING), ("hpg_store_id", STRING)),
    "date_info": _schema(
        ("calendar_date", DATE), ("day_of_week", STRING), ("holiday_flg", INT)
    ),
    "sample_submission": _schema(("id", STRING), ("visitors", DOUBLE)),
}

INPUT_TABLES = tuple(INPUT_SCHEMAS)

# The five statistics kept for every group of visits, in feature order.
STAT_SUFFIXES = ("min_visitors", "mean_visitors", "median_visitors", "max_visitors", "count_observations")

# Columns of the feature tables that are not features.
KEY_COLUMNS = ("split", "id", "air_store_id", "visit_date", "visitors")

DEFAULT_YEARS = (2016, 2017)


def _stat_names(prefix: str) -> list[str]:
    return [f"{prefix}{s}" for s in STAT_SUFFIXES]


def base_feature_names() -> list[str]:
    """The 25 base features, in model order."""
    return (
        ["dow", "year", "month", "day_of_week", "holiday_flg"]
        + _stat_names("week_")
        + ["air_genre_name", "air_area_name", "latitude", "longitude"]
        + RESERVATION_FEATURES
    )


def extended_feature_names(years=DEFAULT_YEARS) -> list[str]:
    """The base features plus overall and per-year store statistics."""
    yearly = [n for y in years for n in _stat_names(f"{y}_")]
    return (
        ["dow", "year", "month", "day_of_week", "holiday_flg"]
        + _stat_names("week_")
        + _stat_names("all_")
        + yearly
        + ["air_genre_name", "air_area_name", "latitude", "longitude"]
        + RESERVATION_FEATURES
    )


RESERVATION_FEATURES = [
    "rs1_x", "rv1_x", "rs2_x", "rv2_x",
    "rs1_y", "rv1_y", "rs2_y", "rv2_y",
    "total_reserv_sum", "total_reserv_mean", "total_reserv_dt_diff_mean",
]
