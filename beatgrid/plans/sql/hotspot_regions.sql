-- uses: block_reports
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT cell_x, cell_y, count(*) AS n FROM block_reports GROUP BY cell_x, cell_y
    QUALIFY count(*) * count(*) OVER () >= 3 * sum(count(*)) OVER ()
), links AS MATERIALIZED (
    SELECT a.cell_x, a.cell_y, b.cell_x AS next_x, b.cell_y AS next_y FROM hot a, hot b
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
), reached AS (
    SELECT [cell_x, cell_y] AS origin, cell_x, cell_y FROM hot
    UNION SELECT origin, next_x, next_y FROM reached JOIN links USING (cell_x, cell_y)
)
SELECT region[1] AS cell_x, region[2] AS cell_y, count(*) AS cells, sum(n)::BIGINT AS reports, max(n) AS peak_reports
FROM hot JOIN (SELECT cell_x, cell_y, min(origin) AS region FROM reached GROUP BY ALL) USING (cell_x, cell_y)
GROUP BY region
