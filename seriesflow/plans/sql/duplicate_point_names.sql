SELECT site_id, point_name, CAST(count(*) AS INTEGER) AS n_points, min(point_id) AS kept_point_id,
  list_sort(list(point_id))[2:] AS other_point_ids
FROM trend_points WHERE point_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
