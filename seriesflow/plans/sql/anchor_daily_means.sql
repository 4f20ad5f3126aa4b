WITH base AS (
  SELECT point_id, min(TRY_CAST(nullif(regexp_extract(metadata_value, '-?[0-9]*[.]?[0-9]+', 0), '') AS DOUBLE)) AS base
  FROM point_meta WHERE metadata_id = 624 GROUP BY ALL),
targets AS (
  SELECT l.point_id, l.station_id, p.site_id, p.class_id, s.anchor_point_id, b.base
  FROM (SELECT DISTINCT point_id, station_id FROM degree_day_points) l
  JOIN trend_points p ON p.point_id = l.point_id
  JOIN weather_stations s ON s.station_id = l.station_id AND s.enabled
  LEFT JOIN base b ON b.point_id = l.point_id),
markers AS (SELECT point_id, date_value, max(loaded_at) AS marker FROM trend_log GROUP BY ALL),
stale AS (
  SELECT t.point_id, t.station_id, t.anchor_point_id, a.date_value, a.marker AS anchor_marker, o.marker AS point_marker
  FROM targets t JOIN markers a ON a.point_id = t.anchor_point_id
  LEFT JOIN markers o ON o.point_id = t.point_id AND o.date_value = a.date_value
  WHERE o.marker IS NULL OR o.marker < a.marker),
readings AS (
  SELECT s.point_id, s.station_id, s.date_value, r.numeric_value
  FROM stale s LEFT JOIN trend_log r ON r.site_id = 140 AND r.point_id = s.anchor_point_id AND r.date_value = s.date_value)
SELECT point_id, date_value, avg(numeric_value) AS mean, count(numeric_value) AS n_values,
  CAST(count(DISTINCT station_id) AS INTEGER) AS n_stations
FROM readings GROUP BY ALL
