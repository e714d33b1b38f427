-- uses: clean_crime_rows, dim_crime_type
SELECT row_number() OVER (ORDER BY tipo_delito, subtipo_delito) AS subtype_id, type_id, tipo_delito AS type,
       subtipo_delito AS description
FROM clean_crime_rows JOIN dim_crime_type t ON t.description = tipo_delito
WHERE subtipo_delito IS NOT NULL GROUP BY type_id, tipo_delito, subtipo_delito
