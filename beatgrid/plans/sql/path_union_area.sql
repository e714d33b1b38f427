-- Each side of each buffer is clipped by the 32 half-planes of every other buffer of its zone. The shoelace
-- formula then adds up what is left of the sides.
-- uses: schools
WITH zones AS (
    SELECT dense_rank() OVER (ORDER BY path_id, neighborhood) AS zone_no, path_id, neighborhood,
           x - min(x) OVER together AS x, y - min(y) OVER together AS y, count(*) OVER together AS schools
    FROM schools WHERE linked AND x IS NOT NULL WINDOW together AS (PARTITION BY path_id, neighborhood)
), centers AS (
    SELECT row_number() OVER () AS center_no, * FROM (SELECT DISTINCT * FROM zones)
), sides AS MATERIALIZED (
    SELECT *, x + 0.001 * cos(k * pi() / 16) AS x1, y + 0.001 * sin(k * pi() / 16) AS y1,
           x + 0.001 * cos((k + 1) * pi() / 16) AS x2, y + 0.001 * sin((k + 1) * pi() / 16) AS y2
    FROM centers, range(32) steps(k)
), depths AS (
    SELECT s.center_no, s.k, o.center_no AS other_no,
           (o.x2 - o.x1) * (s.y1 - o.y1) - (o.y2 - o.y1) * (s.x1 - o.x1) AS at_start,
           (o.x2 - o.x1) * (s.y2 - o.y1) - (o.y2 - o.y1) * (s.x2 - o.x1) AS at_end
    FROM sides s JOIN sides o USING (zone_no)
    WHERE s.center_no != o.center_no AND abs(s.x - o.x) < 0.002 AND abs(s.y - o.y) < 0.002
), covers AS (
    SELECT center_no, k,
           max(CASE WHEN at_start > 0 THEN 0 WHEN at_end > 0 THEN at_start / (at_start - at_end) ELSE 1 END) AS low,
           min(CASE WHEN at_end > 0 THEN 1 WHEN at_start > 0 THEN at_start / (at_start - at_end) ELSE 0 END) AS high
    FROM depths GROUP BY center_no, k, other_no HAVING low < high
), gains AS (
    SELECT center_no, k, greatest(0, high - greatest(low, max(high) OVER earlier)) AS gain FROM covers
    WINDOW earlier AS (PARTITION BY center_no, k ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT path_id, neighborhood, schools, sum((1 - coalesce(covered, 0)) * (x1 * y2 - x2 * y1)) / 2 * 1e10 AS area_m2
FROM sides LEFT JOIN (SELECT center_no, k, sum(gain) AS covered FROM gains GROUP BY ALL) USING (center_no, k)
GROUP BY ALL
