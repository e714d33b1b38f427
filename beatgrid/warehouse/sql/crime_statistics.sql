-- uses: facts, located_points
WITH pairs AS (
    SELECT neighborhood, year, area
    FROM facts JOIN located_points USING (x, y) JOIN raw_neighborhoods USING (neighborhood)
), levels AS (
    SELECT neighborhood, year, count(*) AS crimes_count, area FROM pairs GROUP BY ALL
    UNION ALL SELECT neighborhood, NULL, count(*), area FROM pairs GROUP BY neighborhood, area
    UNION ALL SELECT NULL, year, count(*), (SELECT sum(area) FROM raw_neighborhoods) FROM pairs GROUP BY year
)
SELECT neighborhood, year, crimes_count, crimes_count / nullif(area, 0) * 1e6 AS crimes_per_square_km,
       crimes_count / nullif(area, 0) AS crimes_per_square_meter
FROM levels
