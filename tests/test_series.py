"""Smoothing, level shifts and reconciliation against plain versions."""

import math
from itertools import combinations

import duckdb
import numpy as np
import pytest

from covercast.operators.reconcile import reconciled
from covercast.operators.series import best_cuts
from covercast.plans import series


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_smoothing_equals_a_plain_loop(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    days = duckdb.sql(
        f"SELECT air_store_id, visit_date, avg(ln(1 + visitors)) FROM '{root}/air_visit_data.parquet' WHERE visitors >= 0 GROUP BY 1, 2 ORDER BY 1, 2"
    ).fetchall()
    state = {}
    for store, date, y in days:
        level, offsets = state.setdefault(store, [y, [0.0] * 7])
        error = y - level - offsets[date.weekday()]
        state[store][0] += 0.1 * error
        offsets[date.weekday()] += 0.1 * error
    found = series.smoothed_forecast(spark, root).collect()
    assert len(found) == duckdb.sql(f"SELECT count(*) FROM '{root}/sample_submission.parquet'").fetchall()[0][0]
    for row in found:
        store, date = row.id.rsplit("_", 1)
        level, offsets = state.get(store, (0.0, [0.0] * 7))
        expected = max(0.0, math.expm1(level + offsets[np.datetime64(date).item().weekday()]))
        assert row.visitors == pytest.approx(expected, abs=1e-9)


def _plain_cuts(values, least, penalty):
    options = []
    for n in range(len(values) // least):
        for cuts in combinations(range(least, len(values)), n):
            parts = np.split(values, cuts)
            if all(len(p) >= least for p in parts):
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), len(parts), list(cuts)))
    lowest = min(o[0] for o in options)
    return min((o[1:] for o in options if o[0] <= lowest + 1e-9))[1]


@pytest.mark.parametrize("seed", range(30))
def test_cuts_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(0, 4, 6), 3)[: rng.integers(6, 18)]
    values = values + (seed % 2) * rng.normal(size=len(values)) / 3  # with and without ties
    assert best_cuts(values, 3, 1.0) == _plain_cuts(values, 3, 1.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segments_cover_every_day_once(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    found = series.visit_level_shifts(spark, root).toPandas()
    days = duckdb.sql(
        f"SELECT air_store_id, count(DISTINCT visit_date) AS n, min(visit_date) AS first FROM '{root}/air_visit_data.parquet' WHERE visitors >= 0 GROUP BY 1"
    ).df().set_index("air_store_id")
    by_store = found.groupby("air_store_id")
    assert (by_store["n_days"].sum() == days["n"].loc[by_store["n_days"].sum().index]).all() and by_store.ngroups == len(days)
    for _, one in by_store:
        one = one.sort_values("segment")
        assert list(one["segment"]) == list(range(1, len(one) + 1)) and one["shift"].isna().sum() == 1
        assert (one["first_date"].to_numpy()[1:] > one["last_date"].to_numpy()[:-1]).all()
        assert len(one) == 1 or (one["n_days"] >= 28).all()


def test_reconciliation_equals_the_matrix_solution(spark):
    rng = np.random.default_rng(4)
    area = ["a", "a", "a", "b", "c", "c", None, None]
    names, base = ["a", "b", "c"], rng.uniform(0, 50, 12)
    sums = np.vstack([np.eye(8), [[x == name for x in area] for name in names], np.ones(8)]).astype(float)
    expected = sums @ np.linalg.lstsq(sums, base, rcond=None)[0]
    found = reconciled(
        spark.createDataFrame([(1, f"s{i}", x, float(base[i])) for i, x in enumerate(area)], "day int, node string, area string, base double"),
        spark.createDataFrame([(1, x, float(base[8 + i])) for i, x in enumerate(names)], "day int, area string, base double"),
        spark.createDataFrame([(1, float(base[11]))], "day int, base double"),
        ["day"],
    ).collect()
    rows = {r.node: (r.base, r.visitors) for r in found}
    assert len(found) == 12
    for node, b, x in zip([*(f"s{i}" for i in range(8)), *names, "total"], base, expected, strict=True):
        assert rows[node] == pytest.approx((b, x))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stores_add_up_to_areas_and_total(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    found = series.reconciled_forecast(spark, root).toPandas()
    assert not found.duplicated(["visit_date", "level", "node"]).any()
    sums = found.groupby(["visit_date", "level"])["visitors"].sum().unstack()
    assert np.allclose(sums["store"], sums["total"])
    area = dict(duckdb.sql(f"SELECT air_store_id, air_area_name FROM '{root}/air_store_info.parquet'").fetchall())
    stores = found[found["level"] == "store"]
    by_area = stores.groupby(["visit_date", stores["node"].map(area)])["visitors"].sum()
    areas = found[found["level"] == "area"].set_index(["visit_date", "node"])["visitors"]
    assert np.allclose(areas.sort_index(), by_area.sort_index())
    plain = duckdb.sql(f"""
        WITH kept AS (SELECT DISTINCT * FROM '{root}/air_visit_data.parquet' WHERE visitors >= 0),
        asked AS (SELECT DISTINCT left(id, length(id) - 11) AS s FROM '{root}/sample_submission.parquet'),
        d AS (SELECT visit_date, sum(visitors) AS n FROM kept JOIN asked ON s = air_store_id WHERE visit_date > (SELECT max(visit_date) FROM kept) - 56 GROUP BY 1)
        SELECT isodow(visit_date) - 1, avg(n) FROM d GROUP BY 1""").fetchall()
    totals = found[found["level"] == "total"]
    assert all(row.base == pytest.approx(dict(plain)[row.visit_date.weekday()]) for row in totals.itertuples())
