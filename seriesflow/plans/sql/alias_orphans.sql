WITH links AS (
  SELECT DISTINCT l.building_id, s.station_id, s.link FROM building_stations l JOIN weather_stations s USING (station_id))
SELECT a.point_id, a.site_id, a.point_name, a.building_id, a.class_id, a.hidden,
  (SELECT count(*) FROM links l WHERE l.building_id = a.building_id) AS linked_stations
FROM trend_points a
WHERE a.type_id = 7 AND NOT EXISTS (
  SELECT 1 FROM links l JOIN building_dim b USING (building_id)
  JOIN trend_points w ON w.site_id = 140 AND substr(w.point_name, 1, 4) = l.link
  WHERE l.building_id = a.building_id AND w.class_id = a.class_id)
