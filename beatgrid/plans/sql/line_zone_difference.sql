-- uses: station_zone_difference
SELECT line, year, avg(difference) AS average FROM station_zone_difference GROUP BY ALL
