-- uses: crime_statistics
SELECT commune, year, sum(crimes_count)::BIGINT AS crimes_count, avg(crimes_per_square_km) AS crimes_per_square_km
FROM crime_statistics JOIN raw_neighborhoods USING (neighborhood) WHERE year IS NOT NULL GROUP BY commune, year
