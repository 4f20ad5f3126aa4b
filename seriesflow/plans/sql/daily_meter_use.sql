WITH readings AS (
  SELECT r.point_id, r.date_value AS d, r.numeric_value AS v,
    CAST(epoch(CAST(r.date_value || ' ' || r.time_value AS TIMESTAMP)) AS BIGINT) AS t
  FROM trend_log r JOIN trend_points p ON p.point_id = r.point_id AND p.site_id = r.site_id
  WHERE p.class_id = 1002 AND r.numeric_value IS NOT NULL),
spans AS (
  SELECT point_id, t AS t2, v AS v2, lag(t) OVER w AS t1, lag(v) OVER w AS v1
  FROM readings WINDOW w AS (PARTITION BY point_id ORDER BY t)),
days AS (
  SELECT point_id, t1, t2, CASE WHEN v2 < v1 THEN v2 ELSE v2 - v1 END AS use,
    unnest(range(t1 // 86400, t2 // 86400 + 1)) AS day
  FROM spans WHERE t1 IS NOT NULL),
parts AS (
  SELECT point_id, day, use, t2 - t1 AS length, least(t2, (day + 1) * 86400) - greatest(t1, day * 86400) AS seconds FROM days),
used AS (
  SELECT point_id, DATE '1970-01-01' + CAST(day AS INTEGER) AS date_value, sum(use * seconds / length) AS used,
    CAST(sum(seconds) AS BIGINT) AS covered_seconds
  FROM parts GROUP BY ALL HAVING sum(seconds) > 0)
SELECT u.point_id, u.date_value, u.used, u.covered_seconds, count(r.t) AS n_readings
FROM used u LEFT JOIN readings r ON r.point_id = u.point_id AND r.d = u.date_value GROUP BY ALL
