WITH metrics(metric, ordinal, class_id) AS (VALUES ('precip', 1, 10143), ('precipprob', 2, 10144), ('temp', 3, 13),
  ('feelslike', 4, 10145), ('dew', 5, 182), ('humidity', 6, 97), ('pressure', 7, 692), ('windspeed', 8, 694),
  ('winddir', 9, 695), ('cloudcover', 10, 696), ('uvindex', 11, 10146), ('visibility', 12, 10147))
SELECT s.station_id, m.metric, CAST(m.ordinal AS INTEGER) AS ordinal, s.link || '-' || m.metric AS point_name,
  CAST(m.class_id AS INTEGER) AS class_id
FROM weather_stations s CROSS JOIN metrics m WHERE s.enabled
