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
classes AS (SELECT DISTINCT building_id, class_id FROM sources),
visible AS (SELECT building_id, class_id, point_id, type_id FROM trend_points WHERE hidden = false)
SELECT c.building_id, c.class_id, list_sort(list(v.point_id)) AS blocking_point_ids
FROM classes c JOIN visible v USING (building_id, class_id)
GROUP BY ALL HAVING NOT bool_or(coalesce(v.type_id = 7, false))
