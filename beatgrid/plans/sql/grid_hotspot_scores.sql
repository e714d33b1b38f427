-- uses: city_blocks, block_reports
WITH cells AS (
    SELECT cell_x, cell_y, count(report_no) AS reports
    FROM (SELECT DISTINCT cell_x, cell_y FROM city_blocks) LEFT JOIN block_reports USING (cell_x, cell_y) GROUP BY ALL
), blocks AS (
    SELECT a.*, count(*) AS w, sum(b.reports)::BIGINT AS block_reports
    FROM cells a, range(-1, 2) across(dx), range(-1, 2) upward(dy), cells b
    WHERE b.cell_x = a.cell_x + dx AND b.cell_y = a.cell_y + dy GROUP BY ALL
)
SELECT cell_x, cell_y, reports, block_reports,
       CASE WHEN s > 0 AND w < n THEN (block_reports - m * w) / (s * sqrt((n * w - w * w) / (n - 1))) END AS score
FROM blocks, (SELECT count(*) AS n, avg(reports) AS m, stddev_pop(reports) AS s FROM cells)
