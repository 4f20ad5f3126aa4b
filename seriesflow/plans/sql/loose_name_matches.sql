WITH metrics AS (SELECT unnest(['precip', 'precipprob', 'temp', 'feelslike', 'dew', 'humidity', 'pressure', 'windspeed',
    'winddir', 'cloudcover', 'uvindex', 'visibility']) AS metric),
p AS (SELECT point_id, point_name, left(point_name, 4) AS code FROM trend_points WHERE site_id = 140),
e AS (SELECT station_id, metric, link || '-' || metric AS expected FROM weather_stations, metrics)
SELECT DISTINCT station_id, point_id, 'series' AS use, metric, point_name,
  (SELECT min(x.point_id) FROM p x WHERE x.point_name = expected) AS exact_point_id
FROM e JOIN p ON lower(rtrim(expected, ' ')) = lower(rtrim(point_name, ' ')) AND expected <> point_name
UNION ALL
SELECT DISTINCT station_id, point_id, 'mirror', NULL, point_name, NULL
FROM weather_stations JOIN p ON lower(rtrim(link, ' ')) = lower(rtrim(code, ' ')) AND link <> code
