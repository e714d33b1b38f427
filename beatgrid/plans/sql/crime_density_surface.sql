-- uses: block_reports
WITH spread AS (
    SELECT cell_x + dx AS i, cell_y + dy AS j,
           pow(x - (i + 0.5e0) / 1024, 2) + pow(y - (j + 0.5e0) / 1024, 2) AS squared
    FROM block_reports, range(-3, 4) across(dx), range(-3, 4) upward(dy)
)
SELECT i AS cell_x, j AS cell_y, count(*) AS reports, sum(3 / (pi() * 4e-6) * pow(1 - squared / 4e-6, 2)) AS density
FROM spread WHERE sqrt(squared) < 0.002 GROUP BY i, j
