SELECT station_id, latitude, longitude, link, anchor_point_id FROM weather_stations WHERE enabled
