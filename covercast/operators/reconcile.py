"""Forecasts of stores, areas and their total, changed as little as possible so that they add up.

Each node's own forecast is its base. The new values are the sums of the stores' new values, and the sum of squared
changes over all nodes is least. At that minimum, every store's value is its base less the change of its
area and of the total. Summing this over an area, and then over all areas, leaves one equation for the
total, so a pass up the tree and one down solve it exactly, however many stores there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconciled(stores: DataFrame, areas: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``level``, ``node``, ``base`` and ``visitors`` of all nodes.

    ``stores`` has ``node``, ``area`` (null: only in the total) and ``base``; ``areas`` has ``area`` and ``base``, ``totals`` has
    ``base``, each also with ``keys``. Keys are never null."""
    n, own = F.col("n"), F.col("own")
    sums = stores.groupBy(*keys, "area").agg(F.count("*").alias("n"), F.sum("base").alias("own"))
    sums = sums.join(areas.withColumnRenamed("base", "area_base"), [*keys, "area"], "left")
    # An area's new value is fixed - per_total * (change of the total).
    fixed = F.when(F.col("area").isNull(), own).otherwise((own + n * F.col("area_base")) / (n + 1))
    per_total = F.when(F.col("area").isNull(), n).otherwise(n / (n + 1))
    sums = sums.select(*keys, "area", "area_base", fixed.alias("fixed"), per_total.alias("per_total"))
    top = sums.groupBy(*keys).agg(F.sum("fixed").alias("fixed"), F.sum("per_total").alias("per_total")).join(totals, keys)
    top = top.select(*keys, "base", ((F.col("fixed") - F.col("base")) / (1 + F.col("per_total"))).alias("total_change"))
    middle = sums.join(top.drop("base"), keys).select(
        *keys, "area", F.col("area_base").alias("base"), "total_change",
        (F.col("fixed") - F.col("per_total") * F.col("total_change")).alias("visitors"),
    )
    area_change = F.when(F.col("area").isNull(), 0.0).otherwise(F.col("visitors") - F.col("base"))
    change = middle.select(*keys, "area", (F.col("total_change") + area_change).alias("change")).alias("change")
    same = [F.col(f"stores.{k}").eqNullSafe(F.col(f"change.{k}")) for k in [*keys, "area"]]
    leaves = stores.alias("stores").join(change, same).select(
        *[f"stores.{k}" for k in keys], F.lit("store").alias("level"), "node", "base", (F.col("base") - F.col("change.change")).alias("visitors")
    )
    middle = middle.where(F.col("area").isNotNull()).select(*keys, F.lit("area"), "area", "base", "visitors")
    return leaves.union(middle).union(
        top.select(*keys, F.lit("total"), F.lit("total"), "base", F.col("base") + F.col("total_change"))
    )
