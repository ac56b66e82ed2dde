"""Reservations of both booking channels: lead times, store mapping and the
per-store-day roll-ups used as features.

A roll-up per (air store, visit day) holds

* ``rs1`` sum of lead days, ``rs2`` mean lead days,
* ``rv1`` sum of known party sizes (0 if none is known),
* ``rv2`` mean of known party sizes (NULL if none is known).

Sums and counts are decomposable, so booking-site reservations are first
reduced per (booking-site store, visit day), then mapped to air stores and
reduced again. The map-side partial aggregation of the first step folds the
booking site's hottest store before any shuffle, and the join with the
store mapping sees store-days instead of raw reservations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.functions.columns import lead_days

PARTIAL_COLUMNS = ("n_rows", "lead_sum", "party_sum", "n_party")
ROLLUP_COLUMNS = ("rs1", "rv1", "rs2", "rv2")


def reservation_lead_days(air_reserve: DataFrame, hpg_reserve: DataFrame) -> DataFrame:
    """Every reservation of both channels with its visit date, booking date
    and lead time in calendar days (repeats and NULL stores kept)."""

    def one(df: DataFrame, channel: str, store_col: str) -> DataFrame:
        return df.select(
            F.lit(channel).alias("channel"),
            F.col(store_col).alias("store_id"),
            F.to_date("visit_datetime").alias("visit_date"),
            F.to_date("reserve_datetime").alias("reserve_date"),
            lead_days("visit_datetime", "reserve_datetime").alias("lead_days"),
            "reserve_visitors",
        )

    return one(air_reserve, "air", "air_store_id").unionByName(
        one(hpg_reserve, "hpg", "hpg_store_id")
    )


def map_hpg_to_air(hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Booking-site reservations with the air id of each twin. Inner equi-join:
    unmapped stores drop out, a store with two twins yields two rows."""
    rel = relation.select("air_store_id", "hpg_store_id")
    return hpg_reserve.join(rel, "hpg_store_id", "inner").select(
        "air_store_id", "hpg_store_id", "visit_datetime", "reserve_datetime", "reserve_visitors"
    )


def _partials(df: DataFrame, store_col: str, *keys: Column) -> DataFrame:
    """Decomposable per-(store, visit day) sums and counts of raw reservations, also by ``keys`` if given."""
    return (
        df.where(F.col(store_col).isNotNull())
        .groupBy(F.col(store_col).alias(store_col), F.to_date("visit_datetime").alias("visit_date"), *keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(lead_days("visit_datetime", "reserve_datetime")).cast("long").alias("lead_sum"),
            F.sum("reserve_visitors").alias("party_sum"),
            F.count("reserve_visitors").alias("n_party"),
        )
    )


def air_partials(air_reserve: DataFrame) -> DataFrame:
    return _partials(air_reserve, "air_store_id")


def hpg_mapped_partials(hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Booking-site partials per (booking-site store, day), each repeated once
    per air twin and keyed by the air store (not yet merged across twins).

    Stores without a twin are dropped before their reservations are summed."""
    twinned = hpg_reserve.join(relation.select("hpg_store_id"), "hpg_store_id", "left_semi")
    return _mapped(_partials(twinned, "hpg_store_id"), relation)


def _mapped(per_hpg: DataFrame, relation: DataFrame) -> DataFrame:
    rel = relation.select("air_store_id", "hpg_store_id")
    return per_hpg.join(rel, "hpg_store_id", "inner").select(
        "air_store_id", "visit_date", *PARTIAL_COLUMNS
    )


def hpg_partials(hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Booking-site partials keyed by air store: reduce per booking-site store
    and day, map through the relation, then merge stores with two twins."""
    return merged_twins(_partials(hpg_reserve, "hpg_store_id"), relation)


def merged_twins(per_hpg: DataFrame, relation: DataFrame) -> DataFrame:
    """Sums and counts per booking-site store and day, mapped to air stores and merged there."""
    return (
        _mapped(per_hpg, relation)
        .groupBy("air_store_id", "visit_date")
        .agg(*[F.sum(c).alias(c) for c in PARTIAL_COLUMNS])
    )


def finish_rollup(partials: DataFrame, suffix: str = "") -> DataFrame:
    """Turn partial sums and counts into rs1, rv1, rs2 and rv2."""
    return partials.select(
        "air_store_id",
        "visit_date",
        F.col("lead_sum").alias(f"rs1{suffix}"),
        F.coalesce(F.col("party_sum"), F.lit(0).cast("long")).alias(f"rv1{suffix}"),
        (F.col("lead_sum") / F.col("n_rows")).alias(f"rs2{suffix}"),
        F.try_divide(F.col("party_sum").cast("double"), F.col("n_party")).alias(f"rv2{suffix}"),
    )


def air_reservation_rollup(air_reserve: DataFrame) -> DataFrame:
    return finish_rollup(air_partials(air_reserve))


def hpg_reservation_rollup(hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    return finish_rollup(hpg_partials(hpg_reserve, relation))


def both_channel_rollups(air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Air (``_x``) and booking-site (``_y``) roll-ups side by side per store-day.

    Raw air reservations (one partial each) and the mapped booking-site
    partials go through a single aggregation keyed by (store, day), so both
    channels cost one shuffle here and the feature rows need one join."""
    air_rows = air_reserve.where(F.col("air_store_id").isNotNull()).select(
        "air_store_id",
        F.to_date("visit_datetime").alias("visit_date"),
        F.lit(1).cast("long").alias("n_rows"),
        lead_days("visit_datetime", "reserve_datetime").cast("long").alias("lead_sum"),
        F.col("reserve_visitors").alias("party_sum"),
        F.col("reserve_visitors").isNotNull().cast("long").alias("n_party"),
        F.lit("x").alias("ch"),
    )
    tagged = air_rows.unionByName(
        hpg_mapped_partials(hpg_reserve, relation).withColumn("ch", F.lit("y"))
    )
    return channels_side_by_side(tagged, ["air_store_id", "visit_date"])


def channels_side_by_side(partials: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with the finished roll-ups of the partials whose ``ch`` is x, and of those whose ``ch`` is y."""
    aggs = []
    for ch in ("x", "y"):
        for c in PARTIAL_COLUMNS:
            aggs.append(F.sum(F.when(F.col("ch") == ch, F.col(c))).alias(f"{c}_{ch}"))
    wide = partials.groupBy(*keys).agg(*aggs)
    cols = list(keys)
    for ch in ("x", "y"):
        n, lead, party, n_party = (F.col(f"{c}_{ch}") for c in PARTIAL_COLUMNS)
        cols += [
            lead.alias(f"rs1_{ch}"),
            F.when(n.isNotNull(), F.coalesce(party, F.lit(0).cast("long"))).alias(f"rv1_{ch}"),
            (lead / n).alias(f"rs2_{ch}"),
            F.try_divide(party.cast("double"), n_party).alias(f"rv2_{ch}"),
        ]
    return wide.select(*cols)


def rollups_known_ahead(
    air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame, days_ahead: Sequence[int]
) -> DataFrame:
    """Both channels' roll-ups per store, visit day and each value of ``days_ahead``, of the
    reservations booked at least that many days before the visit.

    Reservations are first summed by the largest value that they meet. Only these sums are
    then counted for each smaller value too, so no reservation is repeated."""
    values = F.array(*[F.lit(d) for d in sorted(set(days_ahead))])
    lead = lead_days("visit_datetime", "reserve_datetime")
    met = F.array_max(F.filter(values, lambda d: d <= lead)).alias("met")
    air = _partials(air_reserve, "air_store_id", met).withColumn("ch", F.lit("x"))
    hpg = _partials(hpg_reserve, "hpg_store_id", met).join(relation.select("air_store_id", "hpg_store_id"), "hpg_store_id")
    both = air.unionByName(hpg.drop("hpg_store_id").withColumn("ch", F.lit("y")))
    each = both.withColumn("days_ahead", F.explode(F.filter(values, lambda d: d <= F.col("met"))))
    return channels_side_by_side(each, ["air_store_id", "visit_date", "days_ahead"])


def dropped_reservations(air_reserve: DataFrame, hpg_reserve: DataFrame, relation: DataFrame) -> DataFrame:
    """Reservations no roll-up uses: air rows without a store, booking-site rows
    without a store or whose store has no twin."""
    cols = ["visit_datetime", "reserve_datetime", "reserve_visitors"]
    air = air_reserve.where(F.col("air_store_id").isNull()).select(
        F.lit("air").alias("channel"), F.col("air_store_id").alias("store_id"), *cols, F.lit("null_store").alias("reason")
    )
    hpg_null = hpg_reserve.where(F.col("hpg_store_id").isNull()).select(
        F.lit("hpg").alias("channel"), F.col("hpg_store_id").alias("store_id"), *cols, F.lit("null_store").alias("reason")
    )
    mapped_ids = relation.select("hpg_store_id").where(F.col("hpg_store_id").isNotNull()).distinct()
    hpg_unmapped = (
        hpg_reserve.where(F.col("hpg_store_id").isNotNull())
        .join(mapped_ids, "hpg_store_id", "left_anti")
        .select(F.lit("hpg").alias("channel"), F.col("hpg_store_id").alias("store_id"), *cols, F.lit("unmapped").alias("reason"))
    )
    return air.unionByName(hpg_null).unionByName(hpg_unmapped)
