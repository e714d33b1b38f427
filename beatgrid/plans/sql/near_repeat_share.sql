-- uses: reports
WITH earlier AS (SELECT type, x, y, fecha + days::INTEGER AS fecha FROM reports, range(1, 8) week(days)),
repeats AS (
    SELECT DISTINCT report_no, true AS repeated FROM reports r JOIN earlier e USING (type, fecha)
    WHERE sqrt((r.x - e.x) * (r.x - e.x) + (r.y - e.y) * (r.y - e.y)) < 0.001
)
SELECT year, type, count(*) AS reports, count(repeated) AS near_repeats, count(repeated) / count(*) AS share
FROM reports LEFT JOIN repeats USING (report_no) WHERE type IS NOT NULL GROUP BY year, type
