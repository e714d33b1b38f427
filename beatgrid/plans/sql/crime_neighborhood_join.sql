-- uses: reports, located_points
SELECT layout, source_id, fecha, hour, x, y, neighborhood FROM reports JOIN located_points USING (x, y)
