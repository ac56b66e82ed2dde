"""Jobs that follow stores' visits over time, and forecasts that add up over areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.functions.columns import restore_target
from covercast.operators.profile import requested_stores, split_request
from covercast.operators.reconcile import reconciled
from covercast.operators.series import level_shifts, smoothed_levels
from covercast.operators.visits import kept_visits
from covercast.session import stored
from covercast.sources.tables import read_table


def smoothed_forecast(spark: SparkSession, root: str, level_share: float = 0.1, weekday_share: float = 0.1) -> DataFrame:
    """Every requested store-day from a level and weekday pattern that follow recent visits most; 0 without history."""
    levels = smoothed_levels(read_table(spark, root, "air_visit_data"), level_share, weekday_share)
    request = split_request(read_table(spark, root, "sample_submission"))
    predicted = restore_target(F.col("level") + F.get("offsets", F.weekday("visit_date")))
    return request.join(levels, "air_store_id", "left").select("id", F.coalesce(predicted, F.lit(0.0)).alias("visitors"))


def visit_level_shifts(spark: SparkSession, root: str, least_days: int = 28, penalty: float = 3.0) -> DataFrame:
    """Segments of each store's history between lasting changes of its usual number of visitors."""
    return level_shifts(read_table(spark, root, "air_visit_data"), least_days, penalty)


def reconciled_forecast(spark: SparkSession, root: str, days: int = 56) -> DataFrame:
    """Forecasts of every requested store, area and the total that add up on every requested date.

    A node's own forecast (``base``) is its mean on that weekday over the last ``days`` days."""
    request = read_table(spark, root, "sample_submission")
    dates = split_request(request).select("visit_date").distinct().withColumn("dow", F.weekday("visit_date"))
    areas = read_table(spark, root, "air_store_info").select("air_store_id", F.col("air_area_name").alias("area"))
    stores = stored(requested_stores(request).join(areas, "air_store_id", "left"), "requested-stores")

    kept = kept_visits(read_table(spark, root, "air_visit_data")).select("air_store_id", "visit_date", "visitors")
    last = kept.agg(F.max("visit_date")).first()[0]
    recent = kept.where(F.col("visit_date") > F.date_sub(F.lit(last).cast("date"), days)).distinct()
    per_day = stored(
        recent.join(stores, "air_store_id").groupBy("air_store_id", "area", "visit_date").agg(F.sum("visitors").alias("visitors")),
        "recent-visits",
    )

    def based(nodes: DataFrame, *node: str) -> DataFrame:
        sums = per_day.groupBy(*node, "visit_date").agg(F.sum("visitors").alias("visitors"))
        means = sums.groupBy(*node, F.weekday("visit_date").alias("dow")).agg(F.avg("visitors").alias("base"))
        grid = nodes.select("*", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("dow"))
        grid = grid.join(means, [*node, "dow"], "left").withColumn("base", F.coalesce("base", F.lit(0.0)))
        return grid

    # Forecasts differ by weekday only, so seven of them are reconciled and then dated.
    adding_up = reconciled(
        based(stores, "air_store_id").withColumnRenamed("air_store_id", "node"),
        based(stores.select("area").where(F.col("area").isNotNull()).distinct(), "area"),
        based(spark.range(1).select()),
        ["dow"],
    )
    return dates.join(adding_up, "dow").select("visit_date", "level", "node", "base", "visitors")
