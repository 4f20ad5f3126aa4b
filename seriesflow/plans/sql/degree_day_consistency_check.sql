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
anchor_days AS (SELECT DISTINCT t.point_id, t.station_id, t.anchor_point_id, m.date_value
  FROM targets t JOIN markers m ON m.point_id = t.anchor_point_id),
readings AS (
  SELECT d.point_id, d.date_value, r.numeric_value
  FROM anchor_days d LEFT JOIN trend_log r ON r.site_id = 140 AND r.point_id = d.anchor_point_id AND r.date_value = d.date_value),
means AS (SELECT point_id, date_value, avg(numeric_value) AS mean FROM readings GROUP BY ALL),
info AS (SELECT DISTINCT point_id, site_id, class_id, base FROM targets),
rows AS (
  SELECT i.site_id, m.point_id, m.date_value, '00:00:00' AS time_value,
    CASE WHEN m.mean IS NULL OR i.base IS NULL THEN NULL
         WHEN i.class_id = 622 THEN greatest(m.mean - i.base, 0)
         ELSE greatest(i.base - m.mean, 0) END AS numeric_value
  FROM means m JOIN info i USING (point_id)),
checked AS (
  SELECT e.point_id, e.date_value, e.numeric_value AS expected, r.numeric_value AS stored,
    CASE WHEN r.point_id IS NULL THEN 'missing'
         WHEN e.numeric_value IS NULL AND r.numeric_value IS NULL THEN NULL
         WHEN e.numeric_value IS NULL OR r.numeric_value IS NULL THEN 'different'
         WHEN abs(e.numeric_value - r.numeric_value) > 1e-9 * greatest(abs(e.numeric_value), abs(r.numeric_value)) THEN 'different'
    END AS issue
  FROM rows e LEFT JOIN trend_log r
    ON r.site_id = e.site_id AND r.point_id = e.point_id AND r.date_value = e.date_value AND r.time_value = '00:00:00')
SELECT * FROM checked WHERE issue IS NOT NULL
