-- uses: block_reports
SELECT z::INTEGER AS zoom, floor(x * pow(2, z))::BIGINT AS cell_x, floor(y * pow(2, z))::BIGINT AS cell_y, year,
       count(*) AS reports
FROM block_reports, range(6, 11) zooms(z) GROUP BY 1, 2, 3, 4
