WITH metrics(metric) AS (VALUES ('precip'), ('precipprob'), ('temp'), ('feelslike'), ('dew'), ('humidity'),
  ('pressure'), ('windspeed'), ('winddir'), ('cloudcover'), ('uvindex'), ('visibility')),
e AS (SELECT s.station_id, m.metric, s.link || '-' || m.metric AS point_name FROM weather_stations s CROSS JOIN metrics m WHERE s.enabled),
found AS (SELECT point_name, min(point_id) AS point_id, CAST(count(*) AS INTEGER) AS matches FROM trend_points WHERE site_id = 140 GROUP BY ALL)
SELECT e.station_id, e.metric, e.point_name, f.point_id, p.class_id, coalesce(f.matches, 0) AS matches
FROM e LEFT JOIN found f USING (point_name) LEFT JOIN trend_points p ON p.point_id = f.point_id
