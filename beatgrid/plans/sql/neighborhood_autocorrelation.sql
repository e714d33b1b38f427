-- uses: crime_statistics, neighborhood_adjacency
WITH centered AS (
    SELECT year, neighborhood, coalesce(crimes_per_square_km, 0) AS value,
           value - avg(value) OVER (PARTITION BY year) AS z
    FROM (SELECT DISTINCT n.neighborhood, year FROM raw_neighborhoods n, crime_statistics
          WHERE area > 0 AND isfinite(area) AND year IS NOT NULL)
    LEFT JOIN crime_statistics USING (neighborhood, year)
), spreads AS (
    SELECT year, count(*) AS n, CASE WHEN count(DISTINCT value) > 1 THEN sum(z * z) END AS squares
    FROM centered GROUP BY year
), products AS (
    SELECT a.year, count(*) AS links, sum(a.z * b.z) AS product
    FROM neighborhood_adjacency JOIN centered a USING (neighborhood)
    JOIN centered b ON b.neighborhood = neighbor AND b.year = a.year GROUP BY a.year
)
SELECT year, coalesce(n, 0) AS units, coalesce(links, 0) AS pairs, n / links * product / squares AS moran_i
FROM (SELECT DISTINCT year FROM crime_statistics WHERE year IS NOT NULL)
LEFT JOIN spreads USING (year) LEFT JOIN products USING (year)
