-- uses: crime_statistics
SELECT now.year, avg(now.crimes_count - earlier.crimes_count) AS avg_difference
FROM crime_statistics now
LEFT JOIN crime_statistics earlier ON earlier.neighborhood = now.neighborhood AND earlier.year + 1 = now.year
WHERE now.neighborhood IS NOT NULL AND now.year IS NOT NULL GROUP BY now.year
