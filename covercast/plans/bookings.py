"""Jobs on what was known from bookings some days before a visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.operators.booking_curve import booked_guests, curve_forecast
from covercast.operators.features import keyed_rows
from covercast.operators.profile import split_request
from covercast.operators.reservations import rollups_known_ahead
from covercast.operators.visits import kept_visits
from covercast.plans.forecasts import weekday_mean_forecast
from covercast.session import stored
from covercast.sources.tables import load_inputs

#: A day's own bookings, the day before, one and two weeks, and the last day of a forecast request.
DAYS_AHEAD = (0, 1, 7, 14, 39)


def reservations_known_ahead(spark: SparkSession, root: str, days_ahead: Sequence[int] = DAYS_AHEAD) -> DataFrame:
    """Reservation features of every training and requested store-day as they stood some days before the visit.

    ``complete`` tells whether all bookings made by then are in the tables; if not, the row has those so far."""
    inp = load_inputs(spark, root)
    latest = max(
        (x for t in (inp.air_reserve, inp.hpg_reserve) if (x := t.agg(F.to_date(F.max("reserve_datetime"))).first()[0])), default=None
    )
    days = F.explode(F.array(*[F.lit(d) for d in sorted(set(days_ahead))])).alias("days_ahead")
    rows = keyed_rows(inp.air_visit_data, inp.sample_submission).select("air_store_id", "visit_date").distinct()
    known = rollups_known_ahead(inp.air_reserve, inp.hpg_reserve, inp.store_id_relation, days_ahead)
    complete = F.coalesce(F.date_sub("visit_date", F.col("days_ahead")) <= F.lit(latest).cast("date"), F.lit(False))
    return rows.select("*", days).join(known, ["air_store_id", "visit_date", "days_ahead"], "left").select(
        "air_store_id", "visit_date", "days_ahead", complete.alias("complete"),
        *[f"{c}_{ch}" for ch in "xy" for c in ("rs1", "rv1", "rs2", "rv2")],
    )


def booking_curve_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The weekday mean of every requested store-day, corrected by how far its bookings are ahead of the usual curve."""
    inp = load_inputs(spark, root)
    kept = kept_visits(inp.air_visit_data)
    until = kept.agg(F.max("visit_date")).first()[0]
    if until is None:
        raise ValueError("there is no visit to learn from")
    guests = stored(booked_guests(inp.air_reserve, inp.hpg_reserve, inp.store_id_relation, until), "booked-guests")
    means = weekday_mean_forecast(spark, root).withColumnRenamed("visitors", "mean")
    return curve_forecast(split_request(inp.sample_submission).join(means, "id"), kept, guests, until)
