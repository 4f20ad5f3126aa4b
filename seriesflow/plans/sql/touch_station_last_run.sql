WITH missing AS (
  SELECT s.station_id, s.anchor_point_id, w.date_value
  FROM weather_stations s CROSS JOIN (SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY) w
  WHERE s.enabled AND NOT EXISTS (
    SELECT 1 FROM trend_log r
    WHERE r.site_id = 140 AND r.point_id = s.anchor_point_id AND r.date_value = w.date_value))
SELECT station_id, latitude, longitude, link, anchor_point_id, enabled,
  CASE WHEN station_id IN (SELECT station_id FROM missing) THEN TIMESTAMP '2026-02-01 00:00:05' ELSE last_run END AS last_run
FROM weather_stations
