"""Nearest stores against a search through all pairs, on made-up places."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import assert_same_rows, duckdb_result
from covercast.operators.nearby import nearest_stores
from covercast.plans.nearby import NEIGHBOR_STORE_PROFILES, neighbor_store_profiles

KIND = "air_store_id string, latitude double, longitude double, genre string"


def _km(a, b) -> float:
    la, lb = math.radians(a[1]), math.radians(b[1])
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(half, 1))), 3)


def _made_up_stores() -> list[tuple]:
    """A crowded place, a town, both sides of the date line, and a store at the far end of the globe."""
    rng = np.random.default_rng(5)
    genres = ["cafe", "bar", None]
    rows = [(f"s{i:03d}", 35.0, 139.0, genres[i % 3]) for i in range(40)]
    rows += [(f"t{i:03d}", 35 + rng.random() / 9, 139 + rng.random() / 9, genres[i % 3]) for i in range(40)]
    rows += [(f"d{i}", 10.0, 179.99 - 359.98 * (i % 2), "bar") for i in range(5)]
    return [*rows, ("far", -35.0, -41.0, "cafe")]


def test_equals_a_search_through_all_pairs(spark):
    rows = _made_up_stores()
    stores = rows[::2] + rows[-3:-2]
    found = nearest_stores(spark.createDataFrame(rows, KIND), spark.createDataFrame(stores, KIND), 4).collect()
    expected = {}
    for a in rows:
        near = sorted((_km(a, b), not (a[3] is not None and a[3] == b[3]), b[0]) for b in stores if b[0] != a[0])
        expected[a[0]] = [(km, store) for km, _, store in near[:4]]
    assert {r.air_store_id: [tuple(x) for x in r.near] for r in found} == expected


def test_few_or_no_stores(spark):
    rows = [("a", 1.0, 1.0, None), ("b", -1.0, -179.0, "bar")]
    both = spark.createDataFrame(rows, KIND)
    found = nearest_stores(both, both, 4).collect()
    assert {r.air_store_id: [x.air_store_id for x in r.near] for r in found} == {"a": ["b"], "b": ["a"]}
    assert nearest_stores(both, both.limit(0), 4).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_reference_sql(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(neighbor_store_profiles(spark, root).toPandas(), duckdb_result(root, NEIGHBOR_STORE_PROFILES))
