-- uses: raw_crimes
SELECT layout, source_id, fecha, franja_horaria, tipo_delito, subtipo_delito FROM raw_crimes
WHERE (franja_horaria IS NULL OR regexp_full_match(franja_horaria, '[0-9]+')) AND sd_point IS NOT TRUE
