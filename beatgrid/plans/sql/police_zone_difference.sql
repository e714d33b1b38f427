-- uses: facts, buffered_points, police_stations, crime_statistics
WITH near AS (
    SELECT name, neighborhood, year, count(*) / min(buffer_m2) AS density
    FROM facts JOIN buffered_points USING (x, y)
    JOIN police_stations s ON kind = 'police' AND site_x = s.x AND site_y = s.y
    GROUP BY ALL
)
SELECT name, neighborhood, avg(crimes_per_square_meter - density) AS average
FROM near JOIN crime_statistics USING (neighborhood, year) GROUP BY ALL
