WITH dd AS (SELECT DISTINCT point_id AS owner_id, station_id FROM degree_day_points),
bs AS (SELECT DISTINCT building_id AS owner_id, station_id FROM building_stations)
SELECT 'degree_day_points' AS link_table, owner_id, station_id, 'missing_station' AS problem FROM dd
  WHERE station_id NOT IN (SELECT station_id FROM weather_stations)
UNION ALL SELECT 'degree_day_points', owner_id, station_id, 'missing_point' FROM dd
  WHERE owner_id NOT IN (SELECT point_id FROM trend_points)
UNION ALL SELECT 'building_stations', owner_id, station_id, 'missing_station' FROM bs
  WHERE station_id NOT IN (SELECT station_id FROM weather_stations)
UNION ALL SELECT 'building_stations', owner_id, station_id, 'missing_building' FROM bs
  WHERE owner_id NOT IN (SELECT building_id FROM building_dim)
