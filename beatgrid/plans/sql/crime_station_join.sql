-- uses: reports, buffered_points, subway_stations
SELECT layout, r.source_id, fecha, hour, r.x, r.y, s.source_id AS station_id, station, line, neighborhood, distance
FROM reports r JOIN buffered_points USING (x, y)
JOIN subway_stations s ON kind = 'subway' AND site_x = s.x AND site_y = s.y
