-- uses: station_year_density, crime_statistics
SELECT station, year, line, usual.crimes_per_square_meter - near.crimes_per_square_meter AS difference
FROM station_year_density near JOIN crime_statistics usual USING (neighborhood, year)
