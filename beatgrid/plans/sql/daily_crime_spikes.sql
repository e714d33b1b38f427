-- uses: crime_neighborhood_join
WITH days AS (SELECT neighborhood, fecha, count(*) AS reports FROM crime_neighborhood_join GROUP BY ALL),
sums AS (
    SELECT d.*, coalesce(sum(e.reports), 0) AS total, coalesce(sum(e.reports * e.reports), 0) AS squares
    FROM days d LEFT JOIN days e ON e.neighborhood = d.neighborhood AND e.fecha BETWEEN d.fecha - 28 AND d.fecha - 1
    GROUP BY ALL
)
SELECT neighborhood, fecha, reports, total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM sums
WHERE fecha >= DATE '2016-01-29' AND reports >= 3 AND 28 * reports > total
  AND (28 * reports - total) * (28 * reports - total) > 9 * (28 * squares - total * total)
