"""Sinks and readers, ingest validation, id parsing and blend edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from covercast.functions.columns import (
    blend_arithmetic,
    blend_geometric,
    blend_harmonic,
    checked_store_of_id,
    date_of_id,
)
from covercast.operators.encoding import rank_codes
from covercast.sources.ingest import ingest_inputs, read_ingested
from covercast.sources.tables import SchemaMismatch, bind_by_name
from covercast.schemas import INPUT_SCHEMAS


def test_bind_by_name_fails_on_mistyped_column(spark):
    df = spark.createDataFrame([("s", "2017-01-01", 3)], "air_store_id string, visit_date string, visitors bigint")
    with pytest.raises(SchemaMismatch, match="visit_date"):
        bind_by_name(df, INPUT_SCHEMAS["air_visit_data"], "air_visit_data")


def test_ingest_counts_and_quarantine(spark, data_root, scratch):
    summary = {r.table_name: r for r in ingest_inputs(spark, f"{data_root}/odd", scratch).collect()}
    assert set(summary) == set(INPUT_SCHEMAS)
    for row in summary.values():
        assert row.rows_read == row.rows_kept + row.rows_rejected
    raw = spark.read.parquet(f"{data_root}/odd/air_visit_data.parquet")
    bad = raw.where(F.col("visitors").isNull() | (F.col("visitors") < 0) | F.col("air_store_id").isNull()).count()
    assert summary["air_visit_data"].rows_rejected == bad
    assert summary["air_visit_data"].rows_read == raw.count()
    kept = read_ingested(spark, scratch, "air_visit_data")
    assert kept.count() == summary["air_visit_data"].rows_kept
    assert kept.schema == INPUT_SCHEMAS["air_visit_data"]
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == sum(r.rows_rejected for r in summary.values())


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def test_id_with_extra_tokens_is_valid(spark):
    row = _ids(spark, "air_a_2017-01-16_x").select(
        checked_store_of_id("id").alias("s"), date_of_id("id").alias("d")
    ).first()
    assert (row.s, row.d) == ("air_a", dt.date(2017, 1, 16))


@pytest.mark.parametrize("bad", ["air_a", "air_a_2017-13-01", "air_a_17-01-01"])
def test_malformed_id_is_an_error(spark, bad):
    with pytest.raises(Exception):
        _ids(spark, bad).select(date_of_id("id"), checked_store_of_id("id")).collect()


def test_blends_at_zero_and_general(spark):
    rows = spark.createDataFrame(
        [(4.0, 9.0), (7.0, 7.0), (0.0, 5.0), (0.0, 0.0), (2.0, -2.0), (None, 1.0)], "x double, y double"
    ).select(
        blend_arithmetic("x", "y").alias("a"), blend_geometric("x", "y").alias("g"), blend_harmonic("x", "y").alias("h")
    ).collect()
    assert rows[0].a == 6.5 and rows[0].g == pytest.approx(6.0) and rows[0].h == pytest.approx(72 / 13)
    assert (rows[1].a, rows[1].g, rows[1].h) == (7.0, 7.0, pytest.approx(7.0))
    assert (rows[2].a, rows[2].g, rows[2].h) == (2.5, 0.0, 0.0)
    assert (rows[3].a, rows[3].g, rows[3].h) == (0.0, 0.0, 0.0)
    assert rows[4].g is None and rows[4].h is None
    assert rows[5].a is None and rows[5].g is None and rows[5].h is None


def test_null_party_sizes_give_zero_sum_and_null_mean(spark):
    from covercast.operators.reservations import air_reservation_rollup

    res = spark.createDataFrame(
        [("s", dt.datetime(2017, 1, 2, 19), dt.datetime(2017, 1, 1, 9), None),
         ("s", dt.datetime(2017, 1, 2, 20), dt.datetime(2017, 1, 2, 9), None),
         (None, dt.datetime(2017, 1, 2, 20), dt.datetime(2017, 1, 2, 9), 4)],
        INPUT_SCHEMAS["air_reserve"],
    )
    rows = air_reservation_rollup(res).collect()
    assert len(rows) == 1
    assert (rows[0].rs1, rows[0].rv1, rows[0].rs2, rows[0].rv2) == (1, 0, 0.5, None)


def test_jobs_write_the_tables_they_return(spark, data_root, scratch):
    from covercast.plans import features

    root = f"{data_root}/sf0.001"
    returned = features.base_feature_tables(spark, root, f"{scratch}/base")
    parts = [spark.read.parquet(f"{scratch}/base/split={x}").count() for x in ("train", "test")]
    assert min(parts) > 0 and sum(parts) == returned.count()
    rejected = features.visit_quarantine(spark, root, f"{scratch}/rejected").count()
    assert spark.read.parquet(f"{scratch}/rejected").count() == rejected


def test_label_codes_are_ranks_by_code_point(spark):
    labels = [f"Tokyo {i}" for i in range(500)] + ["", " Tokyo", "tokyo", "Tōkyō", "東京", "T"]
    rows = spark.createDataFrame([(label,) for label in labels * 2 + [None]], "name string")
    codes = {row["name"]: row["code"] for row in rank_codes(rows, "name").collect()}
    assert codes == {label: i for i, label in enumerate(sorted(labels))}
    assert rank_codes(rows.limit(0), "name").count() == 0


def test_reservations_of_stores_without_a_twin_are_dropped_before_they_are_summed(spark):
    from covercast.operators.reservations import hpg_mapped_partials

    day, rows = dt.datetime(2016, 1, 2), []
    for store, party in (("h1", 2), ("h1", 3), ("h2", 5), (None, 7)):
        rows.append((store, day, day - dt.timedelta(days=1), party))
    booked = spark.createDataFrame(rows, "hpg_store_id string, visit_datetime timestamp_ntz, reserve_datetime timestamp_ntz, reserve_visitors int")
    twins = spark.createDataFrame([("a1", "h1"), ("a2", "h1"), ("a3", "h9")], "air_store_id string, hpg_store_id string")
    sums = hpg_mapped_partials(booked, twins)
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("Aggregate") < plan.find("LeftSemi")
    assert sorted((r.air_store_id, r.n_rows, r.lead_sum, r.party_sum) for r in sums.collect()) == [("a1", 2, 2, 5), ("a2", 2, 2, 5)]


def test_rows_meet_their_reservations_before_the_wide_store_profile(spark):
    from covercast.operators.features import joined_features

    day = dt.date(2016, 1, 2)
    rows = spark.createDataFrame([("a1", day, 5)], "air_store_id string, visit_date date, dow int")
    profile = spark.createDataFrame([("a1", 5, 1.5)], "air_store_id string, dow int, week_mean_visitors double")
    booked = "{}_store_id string, visit_datetime timestamp_ntz, reserve_datetime timestamp_ntz, reserve_visitors int"
    twins = spark.createDataFrame([("a1", "h1")], "air_store_id string, hpg_store_id string")
    joined = joined_features(rows, profile, *[spark.createDataFrame([], booked.format(c)) for c in ("air", "hpg")], twins)
    assert joined.columns.index("rs1_x") < joined.columns.index("week_mean_visitors")
    assert [(r.week_mean_visitors, r.rs1_x) for r in joined.collect()] == [(1.5, None)]
