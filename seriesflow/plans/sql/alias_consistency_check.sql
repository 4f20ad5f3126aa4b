WITH links AS (
  SELECT DISTINCT bs.building_id, bs.station_id, b.site_id AS building_site_id, b.building_name, s.link
  FROM building_stations bs JOIN building_dim b ON b.building_id = bs.building_id
  JOIN weather_stations s ON s.station_id = bs.station_id),
sources AS (
  SELECT l.building_id, l.station_id, p.point_id AS source_point_id, p.class_id, p.point_name, l.building_site_id, l.building_name
  FROM links l JOIN trend_points p ON p.site_id = 140 AND left(p.point_name, 4) = l.link),
pairs AS (
  SELECT s.building_id, s.station_id, s.source_point_id, t.point_id AS target_point_id, s.class_id, s.building_site_id AS site_id
  FROM sources s JOIN trend_points t ON t.building_id = s.building_id AND t.class_id = s.class_id AND t.hidden = false AND t.type_id = 7),
copies AS (
  SELECT p.site_id, p.target_point_id AS point_id, r.date_value, r.time_value, r.numeric_value,
    row_number() OVER (PARTITION BY p.target_point_id, r.date_value, r.time_value ORDER BY p.source_point_id) AS rn
  FROM (SELECT DISTINCT source_point_id, target_point_id, site_id FROM pairs) p
  JOIN trend_log r ON r.site_id = 140 AND r.point_id = p.source_point_id),
expected AS (SELECT * FROM copies WHERE rn = 1),
stored AS (
  SELECT e.point_id, e.date_value, e.time_value, e.numeric_value AS expected, r.numeric_value AS stored, r.point_id IS NOT NULL AS found,
    row_number() OVER (PARTITION BY e.point_id, e.date_value, e.time_value ORDER BY CASE WHEN r.site_id = e.site_id THEN 0 ELSE 1 END) AS rn
  FROM expected e LEFT JOIN trend_log r ON r.point_id = e.point_id AND r.date_value = e.date_value AND r.time_value = e.time_value)
SELECT point_id, date_value, time_value, expected, stored,
  CASE WHEN NOT found THEN 'missing' ELSE 'different' END AS issue
FROM stored WHERE rn = 1 AND (NOT found OR expected IS DISTINCT FROM stored)
