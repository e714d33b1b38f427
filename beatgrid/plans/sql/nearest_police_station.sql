-- uses: reports, nearest_stations
SELECT layout, source_id, fecha, hour, x, y, name, neighborhood, distance
FROM reports JOIN nearest_stations USING (x, y)
