-- uses: borders
WITH corners AS (SELECT DISTINCT neighborhood, x1, y1 FROM borders),
segments AS (
    SELECT DISTINCT neighborhood, list_sort([[x1, y1], [x2, y2]]) AS ends,
           sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)) AS length
    FROM borders
), touching AS (
    SELECT a.neighborhood, b.neighborhood AS neighbor, count(*) AS shared_vertices
    FROM corners a JOIN corners b USING (x1, y1) WHERE a.neighborhood != b.neighborhood GROUP BY ALL
), lengths AS (
    SELECT a.neighborhood, b.neighborhood AS neighbor, sum(a.length) AS length
    FROM segments a JOIN segments b USING (ends) GROUP BY ALL
)
SELECT neighborhood, neighbor, shared_vertices, coalesce(length, 0) AS shared_length
FROM touching LEFT JOIN lengths USING (neighborhood, neighbor)
