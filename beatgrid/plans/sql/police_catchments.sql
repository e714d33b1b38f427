-- uses: nearest_police_station, located_points, police_stations
WITH assigned AS (
    SELECT name, year(fecha) AS year, distance FROM nearest_police_station SEMI JOIN located_points USING (x, y)
)
SELECT name, years.year, count(distance) AS reports, avg(distance) AS mean_distance, max(distance) AS max_distance,
       (rank() OVER (PARTITION BY years.year ORDER BY count(distance) DESC))::INTEGER AS load_rank
FROM (SELECT name, unnest(range(2016, 2022))::INTEGER AS year FROM police_stations WHERE x IS NOT NULL) years
LEFT JOIN assigned USING (name, year) GROUP BY name, years.year
