-- uses: facts, located_points
SELECT hour AS time_range, neighborhood, count(*) AS total_crimes
FROM facts JOIN located_points USING (x, y) GROUP BY hour, neighborhood
WINDOW hours AS (PARTITION BY neighborhood)
QUALIFY 10 * count(*) * count(*) OVER hours > 18 * sum(count(*)) OVER hours
