-- uses: crime_statistics
SELECT year, crimes_count, crimes_per_square_km FROM crime_statistics WHERE neighborhood IS NULL
ORDER BY crimes_count DESC, year LIMIT 1
