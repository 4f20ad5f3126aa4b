WITH p AS (SELECT * FROM weather_payloads QUALIFY row_number() OVER (PARTITION BY station_id, request_date ORDER BY fetched_at DESC) = 1),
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
f AS (SELECT station_id, request_date, fetched_at, reason IS NOT NULL AS failed FROM checked)
SELECT station_id, request_date, fetched_at, failed,
  NOT bool_or(failed) OVER (PARTITION BY station_id ORDER BY request_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kept
FROM f
