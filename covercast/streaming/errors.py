"""Forecast errors that stay up to date while forecasts and visits arrive.

Each micro-batch stores how often it saw each forecast and each visit, under its own number and by date.
Then it recounts the dates that it touched and stores their new errors. A batch that is run again replaces
what it wrote, so nothing counts twice, and rows may arrive in any order and as late as they like.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.functions.columns import log_target
from covercast.operators.profile import split_request
from covercast.operators.visits import kept_visits
from covercast.streaming.rollups import latest_by_key, read_stream, run_to_end

_SEEN = "visit_date date, air_store_id string, forecast double, visitors long, n long, batch long"


def errors_by_date(seen: DataFrame) -> DataFrame:
    """Errors from rows that hold either a ``forecast`` or the ``visitors`` of a store-day, each seen ``n`` times.

    If a store-day has several forecasts, its visits are compared with the highest."""
    forecasts = seen.where("forecast IS NOT NULL").groupBy("visit_date", "air_store_id").agg(
        F.sum("n").alias("n_forecasts"), F.max("forecast").alias("forecast")
    )
    squared = F.pow(log_target("visitors") - log_target("forecast"), 2)
    visits = seen.where("visitors IS NOT NULL").drop("forecast").join(
        forecasts.select("visit_date", "air_store_id", "forecast"), ["visit_date", "air_store_id"], "left"
    ).groupBy("visit_date", "air_store_id").agg(F.sum("n").alias("n_visits"), F.sum(squared * F.col("n")).alias("squared"))
    n_forecasts, n_visits = (F.coalesce(c, F.lit(0)) for c in ("n_forecasts", "n_visits"))
    none = F.lit(0)
    return forecasts.join(visits, ["visit_date", "air_store_id"], "full").groupBy("visit_date").agg(
        F.sum(n_forecasts).alias("n_forecasts"),
        F.sum(F.when(n_forecasts > 0, n_visits).otherwise(none)).alias("n_matched"),
        F.sum(F.when(n_visits == 0, n_forecasts).otherwise(none)).alias("n_without_visit"),
        F.sum(F.when(n_forecasts == 0, n_visits).otherwise(none)).alias("n_without_forecast"),
        F.sum("squared").alias("squared"),
    ).withColumn("rmsle", F.sqrt(F.try_divide("squared", "n_matched"))).drop("squared")


def live_forecast_errors(
    spark: SparkSession, forecasts: str, visits: str, after: dt.date, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Match all forecasts and visits dated later than ``after`` that have arrived since the last run.

    ``forecasts`` holds saved forecasts (``id``, ``visitors``), ``visits`` rows of the visit history.
    Returns the errors of every date so far."""
    asked = split_request(read_stream(spark, "sample_submission", forecasts, files_per_batch), keep=("visitors",))
    actual = kept_visits(read_stream(spark, "air_visit_data", visits, files_per_batch))
    rows = asked.select("visit_date", "air_store_id", F.col("visitors").alias("forecast"), F.lit(None).cast("long").alias("visitors"))
    rows = rows.unionByName(actual.select("visit_date", "air_store_id", F.lit(None).cast("double").alias("forecast"), "visitors"))

    def write(batch: DataFrame, number: int) -> None:
        counted = batch.groupBy("visit_date", "air_store_id", "forecast", "visitors").agg(F.count("*").alias("n"))
        counted.write.mode("overwrite").partitionBy("visit_date").parquet(f"{out_dir}/seen/batch={number}")
        seen = spark.read.schema(_SEEN).parquet(f"{out_dir}/seen").where(F.col("batch") <= number)
        touched = [r[0] for r in seen.where(F.col("batch") == number).select("visit_date").distinct().collect()]  # dates
        errors = errors_by_date(seen.where(F.col("visit_date").isin(touched)))
        errors.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={number}")

    writer = rows.where(F.col("visit_date") > F.lit(after)).writeStream.option("checkpointLocation", checkpoint)
    run_to_end(writer.foreachBatch(write).trigger(availableNow=True).start())
    return latest_by_key(spark, out_dir, ["visit_date"])
