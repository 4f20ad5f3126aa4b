WITH missing AS (
  SELECT s.station_id, s.anchor_point_id, w.date_value
  FROM weather_stations s CROSS JOIN (SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY) w
  WHERE s.enabled AND NOT EXISTS (
    SELECT 1 FROM trend_log r
    WHERE r.site_id = 140 AND r.point_id = s.anchor_point_id AND r.date_value = w.date_value)),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY m.date_value, m.station_id) AS INTEGER) AS call_rank,
    m.station_id, m.date_value AS request_date,
    CAST(s.latitude AS VARCHAR) || ',' || CAST(s.longitude AS VARCHAR) || '/' || strftime(m.date_value, '%Y-%m-%d') AS path
  FROM missing m JOIN weather_stations s USING (station_id))
SELECT * FROM ranked WHERE call_rank <= 1000
