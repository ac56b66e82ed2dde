"""Reference SQL (DuckDB dialect) stating what the feature-side jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. They are the independent statement of the results
that the tests compare the Spark jobs with; they are not used by the jobs.
Shared pieces are CTE bodies joined into a ``WITH`` clause.
"""

from __future__ import annotations

KEPT = "kept AS (SELECT air_store_id, visit_date, visitors FROM air_visit_data WHERE visitors IS NOT NULL AND visitors >= 0)"

REQUEST = (
    "req AS (SELECT id, visitors, split_part(id, '_', 1) || '_' || split_part(id, '_', 2) AS air_store_id, "
    "CAST(split_part(id, '_', 3) AS DATE) AS visit_date FROM sample_submission)"
)

STORES = "stores AS (SELECT DISTINCT air_store_id FROM req)"

GRID = "grid AS (SELECT air_store_id, CAST(d AS INTEGER) AS dow FROM stores, range(7) t(d))"

CALENDAR = (
    "cal AS (SELECT calendar_date AS visit_date, CASE WHEN day_of_week IS NULL THEN NULL "
    "ELSE CAST(dense_rank() OVER (ORDER BY day_of_week) - 1 AS INTEGER) END AS day_of_week, holiday_flg FROM date_info)"
)


def _five(prefix: str, where: str = "") -> str:
    q = '"' if prefix[:1].isdigit() else ""
    return (
        f"min(visitors) AS {q}{prefix}min_visitors{q}, avg(visitors) AS {q}{prefix}mean_visitors{q}, "
        f"median(CAST(visitors AS DOUBLE)) AS {q}{prefix}median_visitors{q}, max(visitors) AS {q}{prefix}max_visitors{q}, "
        f"count(*) AS {q}{prefix}count_observations{q}"
    )


WEEKDAY = f"wk AS (SELECT air_store_id, CAST(isodow(visit_date) - 1 AS INTEGER) AS dow, {_five('week_')} FROM kept GROUP BY 1, 2)"
OVERALL = f"alls AS (SELECT air_store_id, {_five('all_')} FROM kept GROUP BY 1)"
YEAR_2016 = f"y2016 AS (SELECT air_store_id, {_five('2016_')} FROM kept WHERE year(visit_date) = 2016 GROUP BY 1)"
YEAR_2017 = f"y2017 AS (SELECT air_store_id, {_five('2017_')} FROM kept WHERE year(visit_date) = 2017 GROUP BY 1)"

CODES = ", ".join(
    [
        "fitted AS (SELECT * FROM air_store_info WHERE air_store_id IN (SELECT air_store_id FROM stores))",
        "genre AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
        "FROM (SELECT DISTINCT air_genre_name AS v FROM fitted WHERE air_genre_name IS NOT NULL))",
        "area AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code "
        "FROM (SELECT DISTINCT air_area_name AS v FROM fitted WHERE air_area_name IS NOT NULL))",
        "codes AS (SELECT s.air_store_id, g.code AS air_genre_name, a.code AS air_area_name FROM stores s "
        "LEFT JOIN fitted f ON f.air_store_id = s.air_store_id LEFT JOIN genre g ON f.air_genre_name = g.v "
        "LEFT JOIN area a ON f.air_area_name = a.v)",
    ]
)

WEEK_COLS = "w.week_min_visitors, w.week_mean_visitors, w.week_median_visitors, w.week_max_visitors, w.week_count_observations"
ALL_COLS = "a.all_min_visitors, a.all_mean_visitors, a.all_median_visitors, a.all_max_visitors, a.all_count_observations"
Y16_COLS = 'y6."2016_min_visitors", y6."2016_mean_visitors", y6."2016_median_visitors", y6."2016_max_visitors", y6."2016_count_observations"'
Y17_COLS = 'y7."2017_min_visitors", y7."2017_mean_visitors", y7."2017_median_visitors", y7."2017_max_visitors", y7."2017_count_observations"'

PROFILE_BASE = (
    f"pbase AS (SELECT g.air_store_id, g.dow, {WEEK_COLS}, c.air_genre_name, c.air_area_name, i.latitude, i.longitude "
    "FROM grid g LEFT JOIN wk w ON w.air_store_id = g.air_store_id AND w.dow = g.dow "
    "LEFT JOIN codes c ON c.air_store_id = g.air_store_id LEFT JOIN air_store_info i ON i.air_store_id = g.air_store_id)"
)

PROFILE_EXTENDED = (
    f"pext AS (SELECT g.air_store_id, g.dow, {WEEK_COLS}, {ALL_COLS}, {Y16_COLS}, {Y17_COLS}, "
    "c.air_genre_name, c.air_area_name, i.latitude, i.longitude "
    "FROM grid g LEFT JOIN wk w ON w.air_store_id = g.air_store_id AND w.dow = g.dow "
    "LEFT JOIN alls a ON a.air_store_id = g.air_store_id LEFT JOIN y2016 y6 ON y6.air_store_id = g.air_store_id "
    "LEFT JOIN y2017 y7 ON y7.air_store_id = g.air_store_id "
    "LEFT JOIN codes c ON c.air_store_id = g.air_store_id LEFT JOIN air_store_info i ON i.air_store_id = g.air_store_id)"
)

LEAD = "date_diff('day', CAST(reserve_datetime AS DATE), CAST(visit_datetime AS DATE))"

ROLLUP_BODY = (
    "CAST(sum(lead) AS BIGINT) AS rs1, CAST(coalesce(sum(reserve_visitors), 0) AS BIGINT) AS rv1, "
    "avg(lead) AS rs2, avg(reserve_visitors) AS rv2"
)

AIR_ROLLUP = (
    f"ar_roll AS (SELECT air_store_id, CAST(visit_datetime AS DATE) AS visit_date, {ROLLUP_BODY} "
    f"FROM (SELECT *, {LEAD} AS lead FROM air_reserve WHERE air_store_id IS NOT NULL) GROUP BY 1, 2)"
)

HPG_MAPPED = (
    "hr_mapped AS (SELECT r.air_store_id, h.hpg_store_id, h.visit_datetime, h.reserve_datetime, h.reserve_visitors "
    "FROM hpg_reserve h JOIN store_id_relation r ON h.hpg_store_id = r.hpg_store_id)"
)

HPG_ROLLUP = (
    f"hr_roll AS (SELECT air_store_id, CAST(visit_datetime AS DATE) AS visit_date, {ROLLUP_BODY} "
    f"FROM (SELECT *, {LEAD} AS lead FROM hr_mapped) GROUP BY 1, 2)"
)

ROWS = (
    "rows AS (SELECT *, CAST(isodow(visit_date) - 1 AS INTEGER) AS dow, CAST(year(visit_date) AS INTEGER) AS year, "
    "CAST(month(visit_date) AS INTEGER) AS month FROM ("
    "SELECT 'train' AS split, air_store_id || '_' || strftime(visit_date, '%Y-%m-%d') AS id, air_store_id, visit_date, "
    "CAST(visitors AS DOUBLE) AS visitors FROM kept UNION ALL "
    "SELECT 'test' AS split, id, air_store_id, visit_date, CAST(visitors AS DOUBLE) AS visitors FROM req))"
)

RESERVATIONS = (
    "res AS (SELECT r.split, r.id, r.air_store_id, r.visit_date, "
    "x.rs1 AS rs1_x, x.rv1 AS rv1_x, x.rs2 AS rs2_x, x.rv2 AS rv2_x, y.rs1 AS rs1_y, y.rv1 AS rv1_y, y.rs2 AS rs2_y, y.rv2 AS rv2_y, "
    "x.rv1 + y.rv1 AS total_reserv_sum, (x.rv2 + y.rv2) / 2 AS total_reserv_mean, (x.rs2 + y.rs2) / 2 AS total_reserv_dt_diff_mean "
    "FROM rows r LEFT JOIN ar_roll x ON x.air_store_id = r.air_store_id AND x.visit_date = r.visit_date "
    "LEFT JOIN hr_roll y ON y.air_store_id = r.air_store_id AND y.visit_date = r.visit_date)"
)

RES_COLS = [
    "rs1_x", "rv1_x", "rs2_x", "rv2_x", "rs1_y", "rv1_y", "rs2_y", "rv2_y",
    "total_reserv_sum", "total_reserv_mean", "total_reserv_dt_diff_mean",
]
BASE_FEATURES = (
    ["dow", "year", "month", "day_of_week", "holiday_flg"]
    + [f"week_{s}" for s in ("min_visitors", "mean_visitors", "median_visitors", "max_visitors", "count_observations")]
    + ["air_genre_name", "air_area_name", "latitude", "longitude"]
    + RES_COLS
)
EXTENDED_FEATURES = (
    BASE_FEATURES[:10]
    + [f"{p}_{s}" for p in ("all", "2016", "2017")
       for s in ("min_visitors", "mean_visitors", "median_visitors", "max_visitors", "count_observations")]
    + BASE_FEATURES[10:]
)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


def _filled(features: list[str], profile: str) -> str:
    cols = ", ".join(f'coalesce(CAST(f."{c}" AS DOUBLE), -1) AS "{c}"' for c in features)
    return (
        f"SELECT f.split, f.id, f.air_store_id, f.visit_date, f.visitors, {cols} FROM ("
        f"SELECT r.*, cal.day_of_week, cal.holiday_flg, p.* EXCLUDE (air_store_id, dow), "
        f"res.* EXCLUDE (split, id, air_store_id, visit_date) FROM rows r "
        f"LEFT JOIN cal ON cal.visit_date = r.visit_date "
        f"LEFT JOIN {profile} p ON p.air_store_id = r.air_store_id AND p.dow = r.dow "
        f"LEFT JOIN res ON res.split = r.split AND res.id = r.id AND res.visit_date = r.visit_date "
        f"AND res.air_store_id = r.air_store_id) f"
    )


FEATURE_CTES = (KEPT, REQUEST, STORES, GRID, CALENDAR, WEEKDAY, OVERALL, YEAR_2016, YEAR_2017, CODES,
                AIR_ROLLUP, HPG_MAPPED, HPG_ROLLUP, ROWS)

# res joins back to rows on their own keys; repeated visit rows would multiply,
# so reservations are attached per distinct key instead.
RES_BY_KEY = (
    "res AS (SELECT DISTINCT r.split, r.id, r.air_store_id, r.visit_date, "
    "x.rs1 AS rs1_x, x.rv1 AS rv1_x, x.rs2 AS rs2_x, x.rv2 AS rv2_x, y.rs1 AS rs1_y, y.rv1 AS rv1_y, y.rs2 AS rs2_y, y.rv2 AS rv2_y, "
    "x.rv1 + y.rv1 AS total_reserv_sum, (x.rv2 + y.rv2) / 2 AS total_reserv_mean, (x.rs2 + y.rs2) / 2 AS total_reserv_dt_diff_mean "
    "FROM rows r LEFT JOIN ar_roll x ON x.air_store_id = r.air_store_id AND x.visit_date = r.visit_date "
    "LEFT JOIN hr_roll y ON y.air_store_id = r.air_store_id AND y.visit_date = r.visit_date)"
)

BASE_FEATURE_TABLES = _with(*FEATURE_CTES, PROFILE_BASE, RES_BY_KEY) + _filled(BASE_FEATURES, "pbase")
EXTENDED_FEATURE_TABLES = _with(*FEATURE_CTES, PROFILE_EXTENDED, RES_BY_KEY) + _filled(EXTENDED_FEATURES, "pext")

FORECAST_STORES = _with(REQUEST) + "SELECT air_store_id, count(*) AS n_ids FROM req GROUP BY 1"
STORE_WEEKDAY_GRID = _with(REQUEST, STORES, GRID) + "SELECT * FROM grid"
WEEKDAY_VISIT_STATS = (
    _with(KEPT)
    + f"SELECT air_store_id, CAST(isodow(visit_date) - 1 AS INTEGER) AS dow, {_five('')} FROM kept GROUP BY 1, 2"
)
STORE_VISIT_STATS = _with(KEPT, OVERALL) + "SELECT * FROM alls"
STORE_WEEKDAY_PROFILE = (
    _with(KEPT, REQUEST, STORES, GRID, WEEKDAY)
    + f"SELECT g.air_store_id, g.dow, {WEEK_COLS} FROM grid g LEFT JOIN wk w ON w.air_store_id = g.air_store_id AND w.dow = g.dow"
)
YEARLY_VISIT_STATS = (
    _with(KEPT, REQUEST, STORES, YEAR_2016, YEAR_2017)
    + f"SELECT s.air_store_id, {Y16_COLS}, {Y17_COLS} FROM stores s LEFT JOIN y2016 y6 ON y6.air_store_id = s.air_store_id "
    "LEFT JOIN y2017 y7 ON y7.air_store_id = s.air_store_id"
)
VISITS_IN_YEARS = (
    "SELECT air_store_id, visit_date, visitors, CAST(year(visit_date) AS INTEGER) AS year FROM air_visit_data "
    "WHERE year(visit_date) IN (2016, 2017)"
)
CALENDAR_CODES = _with(CALENDAR) + "SELECT * FROM cal"
GENRE_AREA_CODES = _with(REQUEST, STORES, CODES) + "SELECT * FROM codes"
STORE_PROFILE_BASE = _with(KEPT, REQUEST, STORES, GRID, WEEKDAY, CODES, PROFILE_BASE) + "SELECT * FROM pbase"
STORE_PROFILE_EXTENDED = (
    _with(KEPT, REQUEST, STORES, GRID, WEEKDAY, OVERALL, YEAR_2016, YEAR_2017, CODES, PROFILE_EXTENDED)
    + "SELECT * FROM pext"
)
HISTORY_CALENDAR_ROWS = (
    _with(KEPT, CALENDAR)
    + "SELECT k.air_store_id || '_' || strftime(k.visit_date, '%Y-%m-%d') AS id, k.air_store_id, k.visit_date, k.visitors, "
    "CAST(isodow(k.visit_date) - 1 AS INTEGER) AS dow, CAST(year(k.visit_date) AS INTEGER) AS year, "
    "CAST(month(k.visit_date) AS INTEGER) AS month, c.day_of_week, c.holiday_flg "
    "FROM kept k LEFT JOIN cal c ON c.visit_date = k.visit_date"
)
FORECAST_REQUEST_ROWS = (
    _with(REQUEST, CALENDAR)
    + "SELECT r.id, r.air_store_id, r.visit_date, CAST(isodow(r.visit_date) - 1 AS INTEGER) AS dow, "
    "CAST(year(r.visit_date) AS INTEGER) AS year, CAST(month(r.visit_date) AS INTEGER) AS month, c.day_of_week, c.holiday_flg "
    "FROM req r LEFT JOIN cal c ON c.visit_date = r.visit_date"
)
RESERVATION_FEATURES = (
    _with(KEPT, REQUEST, AIR_ROLLUP, HPG_MAPPED, HPG_ROLLUP, ROWS, RESERVATIONS)
    + "SELECT split, id, " + ", ".join(RES_COLS) + " FROM res"
)
RESERVATION_CHANNEL_COVERAGE = (
    _with(KEPT, REQUEST, AIR_ROLLUP, HPG_MAPPED, HPG_ROLLUP, ROWS, RESERVATIONS)
    + "SELECT s.split, c.coverage, count(res.split) AS n_rows FROM (VALUES ('train'), ('test')) s(split) "
    "CROSS JOIN (VALUES ('both'), ('air_only'), ('hpg_only'), ('neither')) c(coverage) "
    "LEFT JOIN res ON res.split = s.split AND c.coverage = CASE WHEN rs1_x IS NOT NULL AND rs1_y IS NOT NULL THEN 'both' "
    "WHEN rs1_x IS NOT NULL THEN 'air_only' WHEN rs1_y IS NOT NULL THEN 'hpg_only' ELSE 'neither' END GROUP BY 1, 2"
)
TRAINING_LABELS = (
    _with(KEPT)
    + "SELECT air_store_id || '_' || strftime(visit_date, '%Y-%m-%d') AS id, air_store_id, visit_date, visitors, "
    "ln(1 + CAST(visitors AS DOUBLE)) AS label FROM kept"
)
VISIT_QUARANTINE = (
    "SELECT air_store_id, visit_date, visitors, CASE WHEN visitors IS NULL THEN 'null_visitors' ELSE 'negative_visitors' END "
    "AS reason FROM air_visit_data WHERE visitors IS NULL OR visitors < 0"
)
DUPLICATE_VISIT_ROWS = (
    "SELECT air_store_id, visit_date, count(*) AS n_rows, count(DISTINCT visitors) AS n_distinct_visitors, "
    "CAST(count(*) - count(visitors) AS BIGINT) AS n_null_visitors FROM air_visit_data GROUP BY 1, 2 HAVING count(*) > 1"
)
REQUEST_STORE_COVERAGE = (
    _with(KEPT, REQUEST, STORES)
    + "SELECT s.air_store_id, coalesce(h.n, 0) AS n_kept_visits, i.air_store_id IS NOT NULL AS has_info, "
    "coalesce(t.n, 0) AS n_twins, CAST(coalesce(h.nd, 0) AS INTEGER) AS n_weekdays_seen FROM stores s "
    "LEFT JOIN (SELECT air_store_id, count(*) AS n, count(DISTINCT isodow(visit_date)) AS nd FROM kept GROUP BY 1) h "
    "ON h.air_store_id = s.air_store_id LEFT JOIN air_store_info i ON i.air_store_id = s.air_store_id "
    "LEFT JOIN (SELECT air_store_id, count(*) AS n FROM store_id_relation GROUP BY 1) t ON t.air_store_id = s.air_store_id"
)
RESERVATION_LEAD_DAYS = (
    f"SELECT 'air' AS channel, air_store_id AS store_id, CAST(visit_datetime AS DATE) AS visit_date, "
    f"CAST(reserve_datetime AS DATE) AS reserve_date, CAST({LEAD} AS INTEGER) AS lead_days, reserve_visitors FROM air_reserve "
    f"UNION ALL SELECT 'hpg', hpg_store_id, CAST(visit_datetime AS DATE), CAST(reserve_datetime AS DATE), "
    f"CAST({LEAD} AS INTEGER), reserve_visitors FROM hpg_reserve"
)
HPG_RESERVATIONS_MAPPED = _with(HPG_MAPPED) + "SELECT * FROM hr_mapped"
AIR_RESERVATION_ROLLUP = _with(AIR_ROLLUP) + "SELECT * FROM ar_roll"
HPG_RESERVATION_ROLLUP = _with(HPG_MAPPED, HPG_ROLLUP) + "SELECT * FROM hr_roll"
DROPPED_RESERVATIONS = (
    "SELECT 'air' AS channel, air_store_id AS store_id, visit_datetime, reserve_datetime, reserve_visitors, 'null_store' AS reason "
    "FROM air_reserve WHERE air_store_id IS NULL UNION ALL "
    "SELECT 'hpg', hpg_store_id, visit_datetime, reserve_datetime, reserve_visitors, "
    "CASE WHEN hpg_store_id IS NULL THEN 'null_store' ELSE 'unmapped' END FROM hpg_reserve "
    "WHERE hpg_store_id IS NULL OR hpg_store_id NOT IN (SELECT hpg_store_id FROM store_id_relation WHERE hpg_store_id IS NOT NULL)"
)
RESERVATION_ROLLUP_STREAM = (
    _with(AIR_ROLLUP, HPG_MAPPED, HPG_ROLLUP)
    + "SELECT 'air' AS channel, * FROM ar_roll UNION ALL SELECT 'hpg' AS channel, * FROM hr_roll"
)

PAST_ONLY_VISIT_STATS = """
WITH kept AS (SELECT * FROM air_visit_data WHERE visitors >= 0),
asked AS (
  SELECT 'train' AS split, air_store_id || '_' || strftime(visit_date, '%Y-%m-%d') AS id, air_store_id, visit_date FROM kept
  UNION ALL
  SELECT 'test', id, split_part(id, '_', 1) || '_' || split_part(id, '_', 2), CAST(split_part(id, '_', 3) AS DATE)
  FROM sample_submission
),
numbered AS (SELECT *, row_number() OVER () AS n FROM asked)
SELECT r.split, r.id, r.air_store_id, r.visit_date,
  min(v.visitors) FILTER (isodow(v.visit_date) = isodow(r.visit_date)) AS week_min_visitors,
  avg(v.visitors) FILTER (isodow(v.visit_date) = isodow(r.visit_date)) AS week_mean_visitors,
  median(v.visitors) FILTER (isodow(v.visit_date) = isodow(r.visit_date)) AS week_median_visitors,
  max(v.visitors) FILTER (isodow(v.visit_date) = isodow(r.visit_date)) AS week_max_visitors,
  nullif(count(v.visitors) FILTER (isodow(v.visit_date) = isodow(r.visit_date)), 0) AS week_count_observations,
  min(v.visitors) AS all_min_visitors, avg(v.visitors) AS all_mean_visitors, median(v.visitors) AS all_median_visitors,
  max(v.visitors) AS all_max_visitors, nullif(count(v.visitors), 0) AS all_count_observations
FROM numbered r LEFT JOIN kept v ON v.air_store_id = r.air_store_id AND v.visit_date < r.visit_date
GROUP BY r.n, r.split, r.id, r.air_store_id, r.visit_date
"""
