-- uses: facts, path_points, path_union_area, crime_statistics
WITH near AS (
    SELECT path_id, neighborhood, year, count(*) AS crimes FROM facts JOIN path_points USING (x, y) GROUP BY ALL
)
SELECT near.path_id, near.neighborhood, count(*)::INTEGER AS years, sum(crimes)::BIGINT AS crimes_amount,
       avg(crimes_per_square_meter - crimes / area_m2) AS average,
       CASE WHEN average >= 0 THEN 'safe' WHEN average > -0.001 THEN 'unsafe'
            WHEN average < -0.001 THEN 'dangerous' END AS rating
FROM near JOIN crime_statistics USING (neighborhood, year)
JOIN path_union_area a ON a.path_id IS NOT DISTINCT FROM near.path_id AND a.neighborhood = near.neighborhood
GROUP BY near.path_id, near.neighborhood
