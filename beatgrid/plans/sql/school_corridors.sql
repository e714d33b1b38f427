-- uses: schools, reports, buffered_points
WITH RECURSIVE places AS (
    SELECT DISTINCT x, y FROM schools WHERE x IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.x, a.y, b.x AS next_x, b.y AS next_y FROM places a, places b
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < 0.002
), reached AS (
    SELECT {x: x, y: y} AS origin, x, y FROM places
    UNION SELECT origin, next_x, next_y FROM reached JOIN links USING (x, y)
), members AS (
    SELECT x, y, min(origin) AS corridor FROM reached GROUP BY x, y
), counts AS (
    SELECT corridor, count(DISTINCT report_no) AS n
    FROM reports JOIN buffered_points USING (x, y) JOIN members m ON kind = 'school' AND site_x = m.x AND site_y = m.y
    GROUP BY corridor
)
SELECT corridor.x AS x, corridor.y AS y, count(*) AS schools, count(DISTINCT path_id) AS paths,
       coalesce(min(n), 0) AS reports
FROM schools JOIN members USING (x, y) LEFT JOIN counts USING (corridor) GROUP BY corridor
