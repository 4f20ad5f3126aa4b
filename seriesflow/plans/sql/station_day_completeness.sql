WITH metrics(metric) AS (VALUES ('precip'), ('precipprob'), ('temp'), ('feelslike'), ('dew'), ('humidity'),
  ('pressure'), ('windspeed'), ('winddir'), ('cloudcover'), ('uvindex'), ('visibility')),
series AS (
  SELECT s.station_id, m.metric, min(p.point_id) AS point_id
  FROM weather_stations s CROSS JOIN metrics m
  JOIN trend_points p ON p.site_id = 140 AND p.point_name = s.link || '-' || m.metric
  GROUP BY ALL),
r AS (SELECT se.station_id, se.metric, t.date_value, t.numeric_value
  FROM series se JOIN trend_log t ON t.site_id = 140 AND t.point_id = se.point_id),
agg AS (SELECT station_id, date_value, count(*) AS n_rows, count(numeric_value) AS non_null,
  CAST(count(DISTINCT metric) AS INTEGER) AS metrics FROM r GROUP BY ALL)
SELECT a.station_id, a.date_value, a.n_rows, a.non_null, a.metrics,
  (SELECT count(*) FROM trend_log t, weather_stations s
    WHERE s.station_id = a.station_id AND t.site_id = 140 AND t.point_id = s.anchor_point_id AND t.date_value = a.date_value) AS anchor_rows
FROM agg a
