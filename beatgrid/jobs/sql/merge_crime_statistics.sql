-- uses: crime_statistics, facts, located_points
WITH sources AS (SELECT DISTINCT neighborhood, year, layout FROM facts JOIN located_points USING (x, y))
SELECT m.*, CASE WHEN max(layout) = 1 THEN 'kept' WHEN min(layout) = 2 THEN 'inserted' ELSE 'updated' END AS outcome
FROM crime_statistics m
JOIN sources s ON coalesce(m.neighborhood = s.neighborhood, true) AND coalesce(m.year = s.year, true) GROUP BY ALL
