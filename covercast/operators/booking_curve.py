"""The booking curve: how a day's booked guests grow until the day itself.

For each number of days ahead, the curve has the share of guests who had booked by
then and not later. Days still to come are used as far as they have been seen:
a day ``n`` days ahead says nothing about bookings made less than ``n`` days before a visit,
so it counts only in the steps it has been through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covercast.functions.columns import lead_days
from covercast.operators.reservations import map_hpg_to_air


def booked_guests(air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame, until: dt.date) -> DataFrame:
    """Guests of both channels per air store, visit day and ``lead`` (days, at least 0), booked up to the date ``until``.

    Unknown and negative party sizes count as no guests. Booking-site rows are summed before they are mapped."""
    booked = F.col("reserve_datetime") < F.lit(until + dt.timedelta(days=1))
    guests = F.sum(F.greatest(F.coalesce("reserve_visitors", F.lit(0)), F.lit(0))).alias("guests")
    lead = F.greatest(lead_days("visit_datetime", "reserve_datetime"), F.lit(0)).alias("lead")

    def summed(rows: DataFrame, store: str) -> DataFrame:
        rows = rows.where(booked & F.col(store).isNotNull())
        return rows.groupBy(store, F.to_date("visit_datetime").alias("visit_date"), lead).agg(guests)

    hpg = summed(hpg_reserve, "hpg_store_id").join(relation.select("air_store_id", "hpg_store_id"), "hpg_store_id")
    return summed(air_reserve, "air_store_id").unionByName(hpg.drop("hpg_store_id"))


def completion(guests: DataFrame, until: dt.date, horizon: int) -> DataFrame:
    """``days`` from 1 to ``horizon`` and the share of a day's guests who have usually booked by so many days before it.

    Each step of the curve is the share of guests booked earlier than ``step`` days ahead among those
    booked by then, over visit days up to ``step`` days after ``until``; 1 without any."""
    ahead = F.greatest(F.datediff("visit_date", F.lit(until)), F.lit(0)).alias("ahead")
    few = guests.groupBy("lead", ahead).agg(F.sum("guests").alias("guests"))
    last = F.least("lead", F.lit(horizon - 1))
    seen = few.where(F.col("ahead") <= last).select("lead", "guests", F.explode(F.sequence("ahead", last)).alias("step"))
    steps = seen.groupBy("step").agg(
        F.sum("guests").alias("by_then"), F.sum(F.when(F.col("lead") > F.col("step"), F.col("guests")).otherwise(0)).alias("earlier")
    )
    steps = guests.sparkSession.range(horizon).withColumnRenamed("id", "step").join(steps, "step", "left")
    share = F.coalesce(F.try_divide("earlier", "by_then"), F.lit(1.0))
    return steps.select(  # one row for each day of the horizon
        (F.col("step") + 1).cast("int").alias("days"), F.product(share).over(Window.orderBy("step")).alias("completion")
    )


def curve_forecast(request: DataFrame, kept: DataFrame, guests: DataFrame, until: dt.date) -> DataFrame:
    """``request`` (``id``, store, ``visit_date``, ``mean``) forecast by its mean, corrected by its bookings.

    What the store usually has booked on that weekday, times the usual completion, is what
    should be booked by now. The forecast differs from the mean by as many guests as bookings do from that."""
    keys = ["air_store_id", "visit_date"]
    per_day = guests.groupBy(*keys).agg(F.sum("guests").alias("booked"))
    usual = kept.select(*keys).join(per_day, keys, "left").groupBy("air_store_id", F.weekday("visit_date").alias("dow")).agg(
        F.avg(F.coalesce("booked", F.lit(0))).alias("usual_guests")
    )
    rows = request.withColumn("dow", F.weekday("visit_date")).withColumn("days", F.datediff("visit_date", F.lit(until)))
    horizon = rows.agg(F.max("days")).first()[0] or 0
    rows = rows.join(per_day, keys, "left").join(usual, ["air_store_id", "dow"], "left")
    rows = rows.join(completion(guests, until, max(horizon, 1)), "days", "left").select(
        "id", "mean",
        F.coalesce("booked", F.lit(0)).alias("guests_so_far"),
        F.coalesce("completion", F.lit(1.0)).alias("completion"),
        F.coalesce("usual_guests", F.lit(0.0)).alias("usual_guests"),
    )
    ahead = F.col("guests_so_far") - F.col("completion") * F.col("usual_guests")
    return rows.withColumn("visitors", F.greatest(F.col("mean") + ahead, F.lit(0.0))).drop("mean")
