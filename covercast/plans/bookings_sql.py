"""Reference SQL (DuckDB dialect) for the jobs in ``bookings.py``, written as plain recounts."""

from __future__ import annotations

from covercast.plans.forecasts_sql import WEEKDAY_MEAN_FORECAST

_KEPT = "kept AS (SELECT * FROM air_visit_data WHERE visitors >= 0)"
_REQUEST = """request AS (
  SELECT id, split_part(id, '_', 1) || '_' || split_part(id, '_', 2) AS air_store_id, CAST(split_part(id, '_', 3) AS DATE) AS visit_date
  FROM sample_submission
)"""
_BOOKED = """booked AS (
  SELECT 'x' AS ch, air_store_id, CAST(visit_datetime AS DATE) AS visit_date, CAST(reserve_datetime AS DATE) AS booked_on, reserve_visitors
  FROM air_reserve WHERE air_store_id IS NOT NULL
  UNION ALL
  SELECT 'y', r.air_store_id, CAST(visit_datetime AS DATE), CAST(reserve_datetime AS DATE), reserve_visitors
  FROM hpg_reserve h JOIN store_id_relation r ON r.hpg_store_id = h.hpg_store_id
)"""

RESERVATIONS_KNOWN_AHEAD = f"""
WITH {_KEPT}, {_REQUEST}, {_BOOKED},
days AS (SELECT air_store_id, visit_date FROM kept UNION SELECT air_store_id, visit_date FROM request),
latest AS (
  SELECT CAST(max(t) AS DATE) AS day
  FROM (SELECT max(reserve_datetime) AS t FROM air_reserve UNION ALL SELECT max(reserve_datetime) FROM hpg_reserve)
)
SELECT d.air_store_id, d.visit_date, v.n AS days_ahead, d.visit_date - v.n <= any_value(latest.day) AS complete,
""" + ", ".join(
    f"CAST(sum(d.visit_date - booked_on) FILTER (ch = '{ch}') AS BIGINT) AS rs1_{ch}, "
    f"CAST(CASE WHEN count(*) FILTER (ch = '{ch}') > 0 THEN coalesce(sum(reserve_visitors) FILTER (ch = '{ch}'), 0) END AS BIGINT) AS rv1_{ch}, "
    f"avg(d.visit_date - booked_on) FILTER (ch = '{ch}') AS rs2_{ch}, avg(reserve_visitors) FILTER (ch = '{ch}') AS rv2_{ch}"
    for ch in "xy"
) + """
FROM days d CROSS JOIN (VALUES (0), (1), (7), (14), (39)) v(n) CROSS JOIN latest
LEFT JOIN booked b ON b.air_store_id = d.air_store_id AND b.visit_date = d.visit_date AND b.booked_on <= d.visit_date - v.n
GROUP BY 1, 2, 3
"""

BOOKING_CURVE_FORECAST = f"""
WITH {_KEPT}, {_REQUEST}, {_BOOKED},
means AS ({WEEKDAY_MEAN_FORECAST}),
last AS (SELECT max(visit_date) AS day FROM kept),
guests AS (
  SELECT air_store_id, visit_date, greatest(visit_date - booked_on, 0) AS lead, greatest(coalesce(reserve_visitors, 0), 0) AS n
  FROM booked, last WHERE booked_on <= last.day
),
steps AS (
  SELECT j, coalesce((SELECT sum(n) FILTER (lead > j) / nullif(sum(n), 0) FROM guests, last WHERE lead >= j AND visit_date <= last.day + j), CASE WHEN
    (SELECT coalesce(sum(n), 0) FROM guests, last WHERE lead >= j AND visit_date <= last.day + j) = 0 THEN 1 ELSE 0 END) AS share
  FROM (SELECT CAST(unnest(range(0, 60)) AS INTEGER) AS j)
),
per_day AS (SELECT air_store_id, visit_date, sum(n) AS n FROM guests GROUP BY 1, 2),
usual AS (
  SELECT k.air_store_id, isodow(k.visit_date) AS dow, avg(coalesce(n, 0)) AS n
  FROM kept k LEFT JOIN per_day USING (air_store_id, visit_date) GROUP BY 1, 2
),
found AS (
  SELECT r.id, CAST(coalesce(p.n, 0) AS BIGINT) AS guests_so_far,
    coalesce((SELECT product(share) FROM steps WHERE j < r.visit_date - (SELECT day FROM last)), 1.0) AS completion,
    coalesce(u.n, 0.0) AS usual_guests, m.visitors AS mean
  FROM request r JOIN means m ON m.id = r.id LEFT JOIN per_day p ON p.air_store_id = r.air_store_id AND p.visit_date = r.visit_date
  LEFT JOIN usual u ON u.air_store_id = r.air_store_id AND u.dow = isodow(r.visit_date)
)
SELECT id, guests_so_far, completion, usual_guests, greatest(mean + guests_so_far - completion * usual_guests, 0.0) AS visitors FROM found
"""
