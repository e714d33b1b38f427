-- uses: station_year_density
WITH shares AS (
    SELECT station, line, year,
           sum(crimes_count) OVER (PARTITION BY year ORDER BY -crimes_count, station, line, neighborhood)
           / sum(crimes_count) OVER (PARTITION BY year) AS crimes_percent
    FROM station_year_density
)
FROM shares QUALIFY lag(crimes_percent, 1, 0) OVER (PARTITION BY year ORDER BY crimes_percent) < 0.5
