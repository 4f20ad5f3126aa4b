WITH links AS (
  SELECT DISTINCT bs.building_id, bs.station_id, b.site_id AS building_site_id, b.building_name, s.link
  FROM building_stations bs JOIN building_dim b ON b.building_id = bs.building_id
  JOIN weather_stations s ON s.station_id = bs.station_id),
sources AS (
  SELECT l.building_id, l.station_id, p.point_id AS source_point_id, p.class_id, p.point_name, l.building_site_id, l.building_name
  FROM links l JOIN trend_points p ON p.site_id = 140 AND left(p.point_name, 4) = l.link),
pairs AS (
  SELECT s.building_id, s.station_id, s.source_point_id, t.point_id AS target_point_id, s.class_id, s.building_site_id AS site_id
  FROM sources s JOIN trend_points t ON t.building_id = s.building_id AND t.class_id = s.class_id AND t.hidden = false AND t.type_id = 7), activity AS (SELECT point_id, date_value, max(loaded_at) AS marker, bool_or(site_id = 140) AS has_weather FROM trend_log GROUP BY ALL),
stale AS (
  SELECT p.source_point_id, p.target_point_id, a.date_value, a.marker AS source_marker, o.marker AS target_marker
  FROM (SELECT DISTINCT source_point_id, target_point_id FROM pairs) p
  JOIN activity a ON a.point_id = p.source_point_id AND a.has_weather
  LEFT JOIN activity o ON o.point_id = p.target_point_id AND o.date_value = a.date_value
  WHERE o.marker IS NULL OR o.marker < a.marker),
copies AS (
  SELECT sites.site_id, s.target_point_id AS point_id, r.date_value, r.time_value, r.numeric_value, s.source_point_id,
    row_number() OVER (PARTITION BY s.target_point_id, r.date_value, r.time_value ORDER BY s.source_point_id) AS rn
  FROM stale s JOIN (SELECT DISTINCT target_point_id, site_id FROM pairs) sites USING (target_point_id)
  JOIN trend_log r ON r.site_id = 140 AND r.point_id = s.source_point_id AND r.date_value = s.date_value)
SELECT site_id, point_id, date_value, time_value, numeric_value, source_point_id FROM copies WHERE rn = 1
