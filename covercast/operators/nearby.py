"""Stores near each other, without comparing all pairs.

Places are points on the globe. A cube grid cuts space into cells as wide as the search radius, so whatever
is within the radius of a place lies in its own or an adjacent cell. The radius grows until a place has
enough stores around it; dense towns are settled within a kilometre and never search further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covercast.session import stored

EARTH_KM = 6371.0
#: Search radii in km; the last one reaches the far side of the globe.
RADII = (1.0, 4.0, 16.0, 64.0, 256.0, 1024.0, 4096.0, 20_016.0)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance, rounded to the metre."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def _cell(width: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(EARTH_KM * x / width) for x in point]


def places_within(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Pairs of a row of ``places`` and one of ``others`` at most ``km`` apart, with ``distance_km``.

    Both have ``latitude`` and ``longitude``; those of ``others`` return as ``near_latitude`` and ``near_longitude``."""
    axes = ("_x", "_y", "_z")
    width = km + 0.001  # distances are rounded to the metre
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = places.select("*", *[c.alias(a) for a, c in zip(axes, _cell(width), strict=True)])
    for axis in axes:
        around = around.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    there = others.select("*", *[c.alias(a) for a, c in zip(axes, _cell(width), strict=True)]).withColumnsRenamed(
        {"latitude": "near_latitude", "longitude": "near_longitude"}
    )
    distance = distance_km(*map(F.col, ("latitude", "longitude", "near_latitude", "near_longitude")))
    return around.join(there, [*axes]).drop(*axes).withColumn("distance_km", distance).where(F.col("distance_km") <= km)


def nearest_stores(asked: DataFrame, stores: DataFrame, k: int) -> DataFrame:
    """For each asked store the array ``near`` of its ``k`` nearest other ``stores``, nearest first.

    Both tables have ``air_store_id``, ``latitude``, ``longitude`` (not null) and ``genre``. An element has
    ``distance_km`` and ``air_store_id``. Ties go to stores of the same genre, then to the lower id.
    Stores of one genre at one place share their search, and only the first few of them can be anyone's neighbours.
    A store without any other store has no row."""
    place, kind = ["latitude", "longitude"], ["latitude", "longitude", "genre"]
    first = Window.partitionBy(*kind).orderBy("air_store_id")
    offered = stores.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n")
    offered = stored(offered, "offered-stores")
    sizes = stored(offered.groupBy(*place).agg(F.count("*").alias("n_stores")), "store-places")

    open_places, found = asked.select(*place).distinct(), []
    around = Window.partitionBy(*place)
    for km in RADII:
        pairs = places_within(open_places, sizes, km).withColumn("_n", F.sum("n_stores").over(around))
        settled = pairs.where(F.lit(km == RADII[-1]) | (F.col("_n") > k)).drop("_n", "n_stores")
        found.append(stored(settled, "near-places"))
        open_places = open_places.join(found[-1].select(*place).distinct(), place, "left_anti")
        if open_places.isEmpty():
            break
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    near = offered.select(
        F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"),
        F.col("genre").alias("near_genre"), F.col("air_store_id").alias("near_id"),
    )
    same = F.coalesce(F.col("genre") == F.col("near_genre"), F.lit(False))
    kinds = asked.select(*kind).distinct()
    ranked = Window.partitionBy(*kind).orderBy("distance_km", F.when(same, 0).otherwise(1), "near_id")
    best = (
        kinds.join(pairs, place)
        .join(near, ["near_latitude", "near_longitude"])
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k + 1)
        .groupBy(*kind)
        .agg(F.array_sort(F.collect_list(F.struct("rank", "distance_km", F.col("near_id").alias("air_store_id")))).alias("near"))
    )
    matches: Sequence[Column] = [asked[c].eqNullSafe(best[c]) for c in kind]
    others = F.slice(F.filter("near", lambda x: x["air_store_id"] != F.col("air_store_id")), 1, k)
    others = F.transform(others, lambda x: x.dropFields("rank"))
    return asked.join(best, [*matches]).select("air_store_id", others.alias("near")).where(F.size("near") > 0)
