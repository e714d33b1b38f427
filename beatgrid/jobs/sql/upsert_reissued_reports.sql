-- uses: raw_crimes, stage_crime_files
WITH changes AS (
    FROM stage_crime_files WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY layout, source_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT layout, source_id, fecha, franja_horaria, tipo_delito, subtipo_delito, outcome
FROM (
    SELECT *, 'kept' AS outcome FROM raw_crimes ANTI JOIN changes USING (layout, source_id)
    UNION ALL BY NAME SELECT *, 'updated' AS outcome FROM changes SEMI JOIN raw_crimes USING (layout, source_id)
    UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM changes ANTI JOIN raw_crimes USING (layout, source_id)
)
