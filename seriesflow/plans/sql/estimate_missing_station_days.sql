WITH metrics AS (SELECT unnest(['precip', 'precipprob', 'temp', 'feelslike', 'dew', 'humidity', 'pressure',
    'windspeed', 'winddir', 'cloudcover', 'uvindex', 'visibility']) AS metric),
series AS (
  SELECT s.station_id, m.metric, min(p.point_id) AS point_id
  FROM weather_stations s CROSS JOIN metrics m
  LEFT JOIN trend_points p ON p.site_id = 140 AND p.point_name = s.link || '-' || m.metric GROUP BY ALL),
hourly AS (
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
  GROUP BY s.station_id, r.date_value, r.time_value),
present AS (SELECT DISTINCT station_id, date_value FROM hourly WHERE temp IS NOT NULL),
days AS (SELECT date_value FROM date_dim WHERE CAST(date_value AS TIMESTAMP) >= TIMESTAMP '2026-02-01 00:00:05' - INTERVAL 6 MONTH
    AND date_value < CAST(TIMESTAMP '2026-02-01 00:00:05' AS DATE) - INTERVAL 1 DAY),
places AS (SELECT station_id, enabled, radians(latitude) AS lat, radians(longitude) AS lon FROM weather_stations
  WHERE isfinite(latitude) AND isfinite(longitude)),
offers AS (
  SELECT s.station_id, d.date_value, o.station_id AS donor_station_id,
    2 * 6371 * asin(sqrt(least(1, pow(sin((o.lat - s.lat) / 2), 2) + cos(s.lat) * cos(o.lat) * pow(sin((o.lon - s.lon) / 2), 2)))) AS km
  FROM places s CROSS JOIN days d JOIN present p ON p.date_value = d.date_value JOIN places o ON o.station_id = p.station_id
  WHERE s.enabled AND NOT EXISTS (SELECT 1 FROM present q WHERE q.station_id = s.station_id AND q.date_value = d.date_value)),
nearest AS (SELECT * FROM offers QUALIFY row_number() OVER (
  PARTITION BY station_id, date_value ORDER BY round(km, 6), donor_station_id) = 1)
SELECT n.station_id, n.date_value, h.time_value, n.donor_station_id, n.km AS distance_km,
  h.precip, h.precipprob, h.temp, h.feelslike, h.dew, h.humidity, h.pressure, h.windspeed, h.winddir, h.cloudcover, h.uvindex, h.visibility
FROM nearest n JOIN hourly h ON h.station_id = n.donor_station_id AND h.date_value = n.date_value
