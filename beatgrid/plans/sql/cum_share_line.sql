-- uses: station_year_density
WITH shares AS (
    SELECT line, year, sum(sum(crimes_count)) OVER (PARTITION BY year ORDER BY -sum(crimes_count), line)
                       / sum(sum(crimes_count)) OVER (PARTITION BY year) AS crimes_percent
    FROM station_year_density GROUP BY line, year
)
FROM shares QUALIFY lag(crimes_percent, 1, 0) OVER (PARTITION BY year ORDER BY crimes_percent) < 0.5
