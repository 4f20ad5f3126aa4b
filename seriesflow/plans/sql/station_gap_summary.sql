WITH win AS (SELECT date_value, row_number() OVER (ORDER BY date_value) AS pos FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY),
missing AS (
  SELECT s.station_id, s.anchor_point_id, w.date_value
  FROM weather_stations s CROSS JOIN (SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY) w
  WHERE s.enabled AND NOT EXISTS (
    SELECT 1 FROM trend_log r
    WHERE r.site_id = 140 AND r.point_id = s.anchor_point_id AND r.date_value = w.date_value)),
m AS (SELECT missing.*, win.pos FROM missing JOIN win USING (date_value)),
runs AS (SELECT station_id, pos - row_number() OVER (PARTITION BY station_id ORDER BY pos) AS island FROM m),
longest AS (SELECT station_id, max(n) AS longest_run FROM (SELECT station_id, island, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL),
agg AS (SELECT station_id, count(*) AS gap_days, min(date_value) AS first_gap, max(date_value) AS last_gap FROM m GROUP BY ALL)
SELECT s.station_id, coalesce(a.gap_days, 0) AS gap_days, a.first_gap, a.last_gap,
  coalesce(l.longest_run, 0) AS longest_run, (SELECT count(*) FROM win) AS window_days
FROM weather_stations s LEFT JOIN agg a USING (station_id) LEFT JOIN longest l USING (station_id)
WHERE s.enabled
