WITH dependents AS (
  SELECT DISTINCT l.point_id, p.site_id, p.class_id
  FROM degree_day_points l JOIN trend_points p ON p.point_id = l.point_id)
SELECT d.point_id, d.site_id, d.class_id, CAST(date_trunc('month', r.date_value) AS DATE) AS month,
  CASE WHEN d.class_id = 622 THEN 'cooling' ELSE 'heating' END AS kind,
  count(*) AS days, count(*) FILTER (WHERE r.numeric_value IS NULL) AS null_days, sum(r.numeric_value) AS total
FROM dependents d JOIN trend_log r ON r.point_id = d.point_id AND r.site_id = d.site_id AND r.time_value = '00:00:00'
GROUP BY ALL
