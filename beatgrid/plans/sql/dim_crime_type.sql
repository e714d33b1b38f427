-- uses: clean_crime_rows
SELECT row_number() OVER (ORDER BY tipo_delito NULLS FIRST) AS type_id, tipo_delito AS description
FROM clean_crime_rows GROUP BY tipo_delito
