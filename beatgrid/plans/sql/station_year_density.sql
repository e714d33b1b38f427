-- uses: facts, buffered_points, subway_stations
SELECT station, year, line, neighborhood, count(*) AS crimes_count, count(*) / min(buffer_m2) AS crimes_per_square_meter
FROM facts JOIN buffered_points USING (x, y) JOIN subway_stations s ON kind = 'subway' AND site_x = s.x AND site_y = s.y
GROUP BY ALL
