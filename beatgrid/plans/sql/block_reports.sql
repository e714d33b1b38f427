-- The reports with a valid longitude and latitude, and their block.
-- uses: reports
SELECT *, floor(x * 1024)::BIGINT AS cell_x, floor(y * 1024)::BIGINT AS cell_y FROM reports
WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
