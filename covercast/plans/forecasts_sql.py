"""Reference SQL (DuckDB dialect) for the forecast-side jobs whose results
are fixed by the data: baselines, blends, request checks and the exact
nearest-neighbour search (written here as a brute-force search over all
pairs, which is only meant for small test tables)."""

from __future__ import annotations

from covercast.plans.features_sql import (
    BASE_FEATURE_TABLES,
    BASE_FEATURES,
    EXTENDED_FEATURE_TABLES,
    EXTENDED_FEATURES,
    KEPT,
    OVERALL,
    REQUEST,
    STORES,
    GRID,
    WEEKDAY,
    _with,
)

WEEKDAY_MEAN_FORECAST = (
    _with(KEPT, REQUEST, WEEKDAY)
    + "SELECT r.id, coalesce(w.week_mean_visitors, 0.0) AS visitors FROM req r LEFT JOIN wk w "
    "ON w.air_store_id = r.air_store_id AND w.dow = CAST(isodow(r.visit_date) - 1 AS INTEGER)"
)

STORE_MEDIAN_FORECAST = (
    _with(KEPT, REQUEST, OVERALL)
    + "SELECT r.id, coalesce(a.all_median_visitors, 0.0) AS visitors FROM req r LEFT JOIN alls a ON a.air_store_id = r.air_store_id"
)

FORECAST_FILE_ROUNDTRIP = WEEKDAY_MEAN_FORECAST

_PAIRS = (
    f"x AS ({WEEKDAY_MEAN_FORECAST}), y AS ({STORE_MEDIAN_FORECAST}), "
    "p AS (SELECT x.id, x.visitors AS visitors_x, y.visitors AS visitors_y FROM x JOIN y ON x.id = y.id)"
)

BLEND_FORECASTS = (
    f"WITH {_PAIRS} SELECT id, visitors_x, visitors_y, (visitors_x + visitors_y) / 2 AS arithmetic, "
    "CASE WHEN visitors_x * visitors_y >= 0 THEN sqrt(visitors_x * visitors_y) END AS geometric, "
    "CASE WHEN visitors_x IS NULL OR visitors_y IS NULL THEN NULL WHEN visitors_x = 0 OR visitors_y = 0 THEN 0.0 "
    "WHEN visitors_x + visitors_y = 0 THEN NULL ELSE 2.0 / (1.0 / visitors_x + 1.0 / visitors_y) END AS harmonic FROM p"
)

AVERAGE_MODEL_PREDICTIONS = (
    f"WITH {_PAIRS}, a AS (SELECT id, exp((ln(1 + visitors_x) + ln(1 + visitors_y)) / 2) - 1 AS v FROM p) "
    "SELECT id, CASE WHEN v < 0 THEN 0.0 ELSE v END AS visitors FROM a"
)

WEEKDAY_MEAN_TRAINING_ERROR = (
    _with(KEPT, REQUEST, STORES, GRID, WEEKDAY)
    + "SELECT count(*) AS n_rows, sqrt(avg(power(ln(1 + CAST(k.visitors AS DOUBLE)) - ln(1 + coalesce(w.week_mean_visitors, 0.0)), 2))) "
    "AS rmsle FROM kept k LEFT JOIN (SELECT g.air_store_id, g.dow, w.week_mean_visitors FROM grid g JOIN wk w "
    "ON w.air_store_id = g.air_store_id AND w.dow = g.dow) w ON w.air_store_id = k.air_store_id "
    "AND w.dow = CAST(isodow(k.visit_date) - 1 AS INTEGER)"
)

SUBMISSION_ID_CHECK = (
    "SELECT id, CASE WHEN id IS NULL THEN 'null_id' "
    "WHEN length(id) - length(replace(id, '_', '')) < 2 THEN 'no_date' "
    "WHEN NOT regexp_matches(split_part(id, '_', 3), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "OR try_strptime(split_part(id, '_', 3), '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason "
    "FROM sample_submission WHERE reason IS NOT NULL"
)


def _knn_pairs(features: list[str], table_sql: str, queries: str) -> str:
    """Brute force: every query against every training row, the four best
    kept per query by (distance, id, label) with a bounded top-4 aggregate."""
    dist = " + ".join(f'power(q."{f}" - t."{f}", 2)' for f in features)
    return (
        f"WITH feat AS ({table_sql}), "
        "tr AS (SELECT *, ln(1 + visitors) AS label FROM feat WHERE split = 'train'), "
        f"qs AS (SELECT *, row_number() OVER () AS qrow FROM feat WHERE split = '{queries}'), "
        f"pairs AS (SELECT q.qrow, q.id, ln(1 + q.visitors) AS own_label, "
        f"{{'distance': sqrt({dist}), 'neighbor_id': t.id, 'label': t.label}} AS cand FROM qs q CROSS JOIN tr t), "
        "best AS (SELECT qrow, id, any_value(own_label) AS own_label, min_by(cand, cand, 4) AS cands "
        "FROM pairs GROUP BY qrow, id), "
        "nb AS (SELECT qrow, id, own_label, c.distance AS distance, c.neighbor_id AS neighbor_id, c.label AS label "
        "FROM (SELECT qrow, id, own_label, unnest(cands) AS c FROM best)), "
        "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY qrow ORDER BY distance, neighbor_id, label) AS INTEGER) "
        "AS neighbor_rank FROM nb) "
    )


KNN_NEIGHBOR_IDS = _knn_pairs(EXTENDED_FEATURES, EXTENDED_FEATURE_TABLES, "test") + (
    "SELECT id, neighbor_rank, neighbor_id, distance, label FROM ranked"
)

KNN_FORECAST = _knn_pairs(EXTENDED_FEATURES, EXTENDED_FEATURE_TABLES, "test") + (
    "SELECT id, CASE WHEN exp(avg(label)) - 1 < 0 THEN 0.0 ELSE exp(avg(label)) - 1 END AS visitors FROM ranked GROUP BY qrow, id"
)

KNN_TRAINING_PREDICTIONS = _knn_pairs(EXTENDED_FEATURES, EXTENDED_FEATURE_TABLES, "train") + (
    "SELECT id, any_value(own_label) AS label, avg(label) AS prediction FROM ranked GROUP BY qrow, id"
)

KNN_TRAINING_ERROR = _knn_pairs(EXTENDED_FEATURES, EXTENDED_FEATURE_TABLES, "train") + (
    "SELECT 'knn' AS model, count(*) AS n_rows, sqrt(avg(power(own - pred, 2))) AS rmsle FROM "
    "(SELECT any_value(own_label) AS own, avg(label) AS pred FROM ranked GROUP BY qrow)"
)

BASE_KNN_TRAINING_ERROR = _knn_pairs(BASE_FEATURES, BASE_FEATURE_TABLES, "train") + (
    "SELECT 'knn_base' AS model, count(*) AS n_rows, sqrt(avg(power(own - pred, 2))) AS rmsle FROM "
    "(SELECT any_value(own_label) AS own, avg(label) AS pred FROM ranked GROUP BY qrow)"
)
