-- uses: facts, peak_year, dim_crime_subtype
SELECT type, count(*) AS crimes_amount FROM facts JOIN peak_year USING (year)
WHERE type IS NOT NULL AND EXISTS (FROM dim_crime_subtype) GROUP BY type
