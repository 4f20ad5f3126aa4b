WITH missing AS (
  SELECT s.station_id, s.anchor_point_id, w.date_value
  FROM weather_stations s CROSS JOIN (SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY) w
  WHERE s.enabled AND NOT EXISTS (
    SELECT 1 FROM trend_log r
    WHERE r.site_id = 140 AND r.point_id = s.anchor_point_id AND r.date_value = w.date_value)),
p AS (SELECT w.* FROM weather_payloads w JOIN missing m ON m.station_id = w.station_id AND m.date_value = w.request_date
  QUALIFY row_number() OVER (PARTITION BY w.station_id, w.request_date ORDER BY w.fetched_at DESC) = 1),
j AS (
  SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_json FROM p),
k AS (
  SELECT *, json_extract_string(CASE WHEN is_json THEN body END, '$.timezone') AS tz,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days')) AS n_days,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days[0].hours')) AS n_hours FROM j),
checked AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status' WHEN NOT is_json THEN 'not_json'
    WHEN tz IS NULL OR tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
    WHEN coalesce(n_days, 0) = 0 THEN 'no_days' WHEN coalesce(n_hours, 0) = 0 THEN 'no_hours' END AS reason FROM k),
ordered AS (SELECT station_id, request_date, reason IS NOT NULL AS failed,
  coalesce(bool_or(reason IS NOT NULL) OVER (PARTITION BY station_id ORDER BY request_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS after_failure
  FROM checked),
counted AS (SELECT station_id, count(*) AS calls, count(*) FILTER (WHERE failed) AS failures FROM ordered WHERE NOT after_failure GROUP BY ALL)
SELECT g.station_id, coalesce(c.calls, 0) AS calls, coalesce(c.failures, 0) AS failures, coalesce(c.failures, 0) = 0 AS ok
FROM (SELECT DISTINCT station_id FROM missing) g LEFT JOIN counted c USING (station_id)
