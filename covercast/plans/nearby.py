"""Profiles of stores from the visits of the stores around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covercast.operators.nearby import nearest_stores
from covercast.operators.profile import requested_stores, store_weekday_grid
from covercast.operators.stats import counted_stats, visit_counts
from covercast.operators.visits import kept_visits
from covercast.session import stored
from covercast.sources.tables import read_table


def neighbor_store_profiles(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Weekday statistics of every requested store from the visits of its ``k`` nearest other stores.

    A store's own visits are never part of them, so stores with history show how good the profile is
    for those without. A store that ``air_store_info`` lists twice stands at the first of its places."""
    visits, request = read_table(spark, root, "air_visit_data"), read_table(spark, root, "sample_submission")
    info = read_table(spark, root, "air_store_info").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    placed = info.groupBy("air_store_id").agg(
        F.min(F.struct("latitude", "longitude", F.lower(F.trim("air_genre_name")).alias("genre"))).alias("at")
    ).select("air_store_id", "at.*")
    history = stored(kept_visits(visits).select("air_store_id").where("air_store_id IS NOT NULL").distinct(), "stores-with-history")
    near = nearest_stores(
        placed.join(requested_stores(request), "air_store_id"), placed.join(history, "air_store_id"), k
    ).select(
        "air_store_id",
        F.size("near").alias("n_neighbors"),
        F.element_at("near", -1)["distance_km"].alias("farthest_km"),
        F.array_sort("near.air_store_id").alias("group"),
    )
    near = stored(near, "nearest-stores")
    # Stores side by side have the same neighbours, whose visits are then counted once.
    counts = visit_counts(visits).groupBy("air_store_id", "dow", "visitors").agg(F.sum("n").alias("n"))
    members = near.select("group").distinct().select("group", F.explode("group").alias("air_store_id"))
    profiles = members.join(counts, "air_store_id").groupBy("group", "dow").agg(*counted_stats("week_"))
    return (
        store_weekday_grid(request)
        .join(history.withColumn("has_history", F.lit(True)), "air_store_id", "left")
        .join(near, "air_store_id", "left")
        .join(profiles, ["group", "dow"], "left")
        .select(
            "air_store_id", "dow", F.coalesce("has_history", F.lit(False)).alias("has_history"),
            F.coalesce("n_neighbors", F.lit(0)).alias("n_neighbors"), "farthest_km",
            *[c for c in profiles.columns if c.startswith("week_")],
        )
    )


#: Compares every requested store with every store that has a kept visit.
NEIGHBOR_STORE_PROFILES = """
WITH kept AS (SELECT * FROM air_visit_data WHERE visitors >= 0),
placed AS (
  SELECT air_store_id, min((latitude, longitude, lower(trim(air_genre_name)))) AS place
  FROM air_store_info WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
stores AS (SELECT air_store_id, radians(place[1]) AS lat, radians(place[2]) AS lon, place[3] AS genre FROM placed),
asked AS (SELECT DISTINCT split_part(id, '_', 1) || '_' || split_part(id, '_', 2) AS air_store_id FROM sample_submission),
pairs AS (
  SELECT a.air_store_id, b.air_store_id AS near, coalesce(a.genre = b.genre, false) AS same,
    round(2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS km
  FROM asked JOIN stores a USING (air_store_id) JOIN stores b ON a.air_store_id <> b.air_store_id
  WHERE b.air_store_id IN (SELECT air_store_id FROM kept)
),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY air_store_id ORDER BY km, same DESC, near) <= 4
),
reach AS (SELECT air_store_id, count(*) AS n, max(km) AS km FROM nearest GROUP BY ALL),
profiles AS (
  SELECT n.air_store_id, isodow(visit_date) - 1 AS dow, min(visitors) AS lo, avg(visitors) AS mean,
    median(visitors) AS mid, max(visitors) AS hi, count(*) AS n
  FROM nearest n JOIN kept k ON k.air_store_id = n.near GROUP BY ALL
)
SELECT a.air_store_id, d.dow::INT AS dow, a.air_store_id IN (SELECT air_store_id FROM kept) AS has_history,
  coalesce(r.n, 0)::INT AS n_neighbors, r.km AS farthest_km, p.lo AS week_min_visitors, p.mean AS week_mean_visitors,
  p.mid AS week_median_visitors, p.hi AS week_max_visitors, p.n AS week_count_observations
FROM asked a CROSS JOIN range(7) d(dow) LEFT JOIN reach r USING (air_store_id)
LEFT JOIN profiles p ON p.air_store_id = a.air_store_id AND p.dow = d.dow
"""
