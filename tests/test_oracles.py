"""Every job whose result is fixed by the data is compared with its reference
SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from covercast.plans import bookings, bookings_sql
from covercast.plans import features as pf
from covercast.plans import features_sql as fsql
from covercast.plans import forecasts as pc
from covercast.plans import forecasts_sql as csql

CASES = {
    "forecast_stores": (pf.forecast_stores, fsql.FORECAST_STORES),
    "store_weekday_grid": (pf.store_weekday_grid, fsql.STORE_WEEKDAY_GRID),
    "weekday_visit_stats": (pf.weekday_visit_stats, fsql.WEEKDAY_VISIT_STATS),
    "store_visit_stats": (pf.store_visit_stats, fsql.STORE_VISIT_STATS),
    "store_weekday_profile": (pf.store_weekday_profile, fsql.STORE_WEEKDAY_PROFILE),
    "yearly_visit_stats": (pf.yearly_visit_stats, fsql.YEARLY_VISIT_STATS),
    "visits_in_years": (pf.visits_in_years, fsql.VISITS_IN_YEARS),
    "calendar_codes": (pf.calendar_codes, fsql.CALENDAR_CODES),
    "genre_area_codes": (pf.genre_area_codes, fsql.GENRE_AREA_CODES),
    "store_profile_base": (pf.store_profile_base, fsql.STORE_PROFILE_BASE),
    "store_profile_extended": (pf.store_profile_extended, fsql.STORE_PROFILE_EXTENDED),
    "history_calendar_rows": (pf.history_calendar_rows, fsql.HISTORY_CALENDAR_ROWS),
    "forecast_request_rows": (pf.forecast_request_rows, fsql.FORECAST_REQUEST_ROWS),
    "reservation_features": (pf.reservation_features, fsql.RESERVATION_FEATURES),
    "reservation_channel_coverage": (pf.reservation_channel_coverage, fsql.RESERVATION_CHANNEL_COVERAGE),
    "past_only_visit_stats": (pf.past_only_visit_stats, fsql.PAST_ONLY_VISIT_STATS),
    "training_labels": (pf.training_labels, fsql.TRAINING_LABELS),
    "visit_quarantine": (pf.visit_quarantine, fsql.VISIT_QUARANTINE),
    "duplicate_visit_rows": (pf.duplicate_visit_rows, fsql.DUPLICATE_VISIT_ROWS),
    "request_store_coverage": (pf.request_store_coverage, fsql.REQUEST_STORE_COVERAGE),
    "reservation_lead_days": (pf.reservation_lead_days, fsql.RESERVATION_LEAD_DAYS),
    "hpg_reservations_mapped": (pf.hpg_reservations_mapped, fsql.HPG_RESERVATIONS_MAPPED),
    "air_reservation_rollup": (pf.air_reservation_rollup, fsql.AIR_RESERVATION_ROLLUP),
    "hpg_reservation_rollup": (pf.hpg_reservation_rollup, fsql.HPG_RESERVATION_ROLLUP),
    "dropped_reservations": (pf.dropped_reservations, fsql.DROPPED_RESERVATIONS),
    "base_feature_tables": (pf.base_feature_tables, fsql.BASE_FEATURE_TABLES),
    "extended_feature_tables": (pf.extended_feature_tables, fsql.EXTENDED_FEATURE_TABLES),
    "weekday_mean_forecast": (pc.weekday_mean_forecast, csql.WEEKDAY_MEAN_FORECAST),
    "store_median_forecast": (pc.store_median_forecast, csql.STORE_MEDIAN_FORECAST),
    "blend_forecasts": (pc.blend_forecasts, csql.BLEND_FORECASTS),
    "average_model_predictions": (pc.average_model_predictions, csql.AVERAGE_MODEL_PREDICTIONS),
    "weekday_mean_training_error": (pc.weekday_mean_training_error, csql.WEEKDAY_MEAN_TRAINING_ERROR),
    "submission_id_check": (pc.submission_id_check, csql.SUBMISSION_ID_CHECK),
    "reservations_known_ahead": (bookings.reservations_known_ahead, bookings_sql.RESERVATIONS_KNOWN_AHEAD),
    "booking_curve_forecast": (bookings.booking_curve_forecast, bookings_sql.BOOKING_CURVE_FORECAST),
    "forecast_file_roundtrip": (pc.forecast_file_roundtrip, csql.FORECAST_FILE_ROUNDTRIP),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    root = f"{data_root}/{scale}"
    expected = duckdb_result(root, sql)
    actual = job(spark, root).toPandas()
    assert list(actual.columns) == list(expected.columns), f"{name}: columns {list(actual.columns)}"
    assert_same_rows(actual, expected, label=f"{name}@{scale}")
