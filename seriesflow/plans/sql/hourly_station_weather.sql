WITH metrics AS (SELECT unnest(['precip', 'precipprob', 'temp', 'feelslike', 'dew', 'humidity', 'pressure',
    'windspeed', 'winddir', 'cloudcover', 'uvindex', 'visibility']) AS metric),
series AS (
  SELECT s.station_id, m.metric, min(p.point_id) AS point_id
  FROM weather_stations s CROSS JOIN metrics m
  LEFT JOIN trend_points p ON p.site_id = 140 AND p.point_name = s.link || '-' || m.metric GROUP BY ALL)
SELECT s.station_id, r.date_value, r.time_value,
  max(r.numeric_value) FILTER (s.metric = 'precip') AS precip,
  max(r.numeric_value) FILTER (s.metric = 'precipprob') AS precipprob,
  max(r.numeric_value) FILTER (s.metric = 'temp') AS temp,
  max(r.numeric_value) FILTER (s.metric = 'feelslike') AS feelslike,
  max(r.numeric_value) FILTER (s.metric = 'dew') AS dew,
  max(r.numeric_value) FILTER (s.metric = 'humidity') AS humidity,
  max(r.numeric_value) FILTER (s.metric = 'pressure') AS pressure,
  max(r.numeric_value) FILTER (s.metric = 'windspeed') AS windspeed,
  max(r.numeric_value) FILTER (s.metric = 'winddir') AS winddir,
  max(r.numeric_value) FILTER (s.metric = 'cloudcover') AS cloudcover,
  max(r.numeric_value) FILTER (s.metric = 'uvindex') AS uvindex,
  max(r.numeric_value) FILTER (s.metric = 'visibility') AS visibility
FROM series s JOIN trend_log r ON r.point_id = s.point_id AND r.site_id = 140
GROUP BY s.station_id, r.date_value, r.time_value
