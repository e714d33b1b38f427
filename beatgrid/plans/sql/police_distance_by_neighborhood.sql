-- uses: facts, nearest_stations
SELECT neighborhood, avg(distance) AS distance FROM facts JOIN nearest_stations USING (x, y) GROUP BY ALL
