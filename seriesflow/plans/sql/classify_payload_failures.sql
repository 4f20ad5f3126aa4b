WITH p AS (SELECT DISTINCT * FROM weather_payloads), j AS (
  SELECT *, coalesce(json_valid(body), false) AS is_json FROM p),
k AS (
  SELECT *, json_extract_string(CASE WHEN is_json THEN body END, '$.timezone') AS tz,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days')) AS n_days,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days[0].hours')) AS n_hours FROM j),
checked AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status' WHEN NOT is_json THEN 'not_json'
    WHEN tz IS NULL OR tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
    WHEN coalesce(n_days, 0) = 0 THEN 'no_days' WHEN coalesce(n_hours, 0) = 0 THEN 'no_hours' END AS reason FROM k)
SELECT station_id, request_date, fetched_at, status, reason FROM checked WHERE reason IS NOT NULL
