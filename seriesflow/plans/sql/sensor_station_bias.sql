WITH sources AS (
  SELECT DISTINCT l.building_id, w.class_id, w.point_id AS source_point_id
  FROM building_stations l JOIN building_dim b USING (building_id) JOIN weather_stations s USING (station_id)
  JOIN trend_points w ON w.site_id = 140 AND substr(w.point_name, 1, 4) = s.link),
pairs AS (
  SELECT p.point_id, s.source_point_id, p.building_id, p.class_id
  FROM trend_points p JOIN sources s USING (building_id, class_id) WHERE p.hidden = false AND p.type_id = 1),
hourly AS (
  SELECT r.point_id, r.date_value, substr(r.time_value, 1, 2) AS hour, avg(r.numeric_value) AS value
  FROM trend_log r JOIN trend_points p ON p.point_id = r.point_id AND p.site_id = r.site_id
  WHERE r.numeric_value IS NOT NULL GROUP BY ALL)
SELECT p.point_id, p.source_point_id, p.building_id, p.class_id, count(b.value) AS n_hours,
  avg(a.value - b.value) AS bias, sqrt(avg((a.value - b.value) ** 2)) AS rmse
FROM pairs p LEFT JOIN hourly a ON a.point_id = p.point_id
LEFT JOIN hourly b ON b.point_id = p.source_point_id AND b.date_value = a.date_value AND b.hour = a.hour
GROUP BY ALL
