WITH metrics AS (SELECT unnest(['precip', 'precipprob', 'temp', 'feelslike', 'dew', 'humidity', 'pressure',
    'windspeed', 'winddir', 'cloudcover', 'uvindex', 'visibility']) AS metric),
series AS (
  SELECT s.station_id, m.metric, min(p.point_id) AS point_id
  FROM weather_stations s CROSS JOIN metrics m
  LEFT JOIN trend_points p ON p.site_id = 140 AND p.point_name = s.link || '-' || m.metric GROUP BY ALL),
days AS (
  SELECT DISTINCT s.station_id, r.date_value
  FROM weather_stations s JOIN trend_log r ON r.site_id = 140 AND r.point_id = s.anchor_point_id)
SELECT d.station_id, d.date_value, s.metric, s.point_id, count(r.point_id) AS n_readings,
  count(r.numeric_value) AS n_values, count(r.numeric_value) = 0 AS missing
FROM days d JOIN series s USING (station_id)
LEFT JOIN trend_log r ON r.site_id = 140 AND r.point_id = s.point_id AND r.date_value = d.date_value
GROUP BY ALL
