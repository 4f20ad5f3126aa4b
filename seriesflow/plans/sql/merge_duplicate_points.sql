WITH grouped AS (
  SELECT point_id, min(point_id) OVER w AS kept, count(*) OVER w AS n FROM trend_points
  WINDOW w AS (PARTITION BY site_id, point_name, class_id, building_id, coalesce(type_id = 7, false))),
moved AS (
  SELECT l.*, kept, row_number() OVER (PARTITION BY l.site_id, kept, date_value, time_value ORDER BY loaded_at DESC, point_id) AS place
  FROM trend_log l JOIN grouped USING (point_id) WHERE n > 1)
SELECT site_id, kept AS point_id, date_value, time_value, raw_value, numeric_value, point_id AS former_point_id FROM moved WHERE place = 1
