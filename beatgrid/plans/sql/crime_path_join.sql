-- uses: reports, path_points
SELECT layout, source_id, fecha, hour, x, y, path_id, neighborhood, schools FROM reports JOIN path_points USING (x, y)
