WITH p AS (SELECT DISTINCT * FROM weather_payloads), j AS (
  SELECT *, coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_json FROM p),
k AS (
  SELECT *, json_extract_string(CASE WHEN is_json THEN body END, '$.timezone') AS tz,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days')) AS n_days,
    json_array_length(json_extract(CASE WHEN is_json THEN body END, '$.days[0].hours')) AS n_hours FROM j),
checked AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status' WHEN NOT is_json THEN 'not_json'
    WHEN tz IS NULL OR tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone'
    WHEN coalesce(n_days, 0) = 0 THEN 'no_days' WHEN coalesce(n_hours, 0) = 0 THEN 'no_hours' END AS reason FROM k), usable AS (SELECT * FROM checked WHERE reason IS NULL),
entries AS (
  SELECT station_id, request_date, fetched_at, tz, CAST(i AS INTEGER) AS position,
    json_extract(body, '$.days[0].hours[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(n_hours AS BIGINT))) AS i FROM usable)),
localized AS (
  SELECT *, CAST(json_extract_string(e, '$.datetimeEpoch') AS BIGINT) AS datetime_epoch,
    timezone(tz, to_timestamp(CAST(json_extract_string(e, '$.datetimeEpoch') AS BIGINT))) AS local_ts FROM entries)
SELECT station_id, request_date, fetched_at, local_ts, min(position) AS position, arg_min(datetime_epoch, position) AS datetime_epoch
FROM localized GROUP BY ALL
