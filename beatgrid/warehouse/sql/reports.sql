-- The raw rows with a usable hour, date and point.
-- uses: raw_crimes
SELECT row_number() OVER () AS report_no, layout, source_id, fecha, try_cast(franja_horaria AS INTEGER) AS hour, x, y,
       tipo_delito AS type, subtipo_delito AS subtype, year(fecha)::INTEGER AS year, barrio, uso_armas,
       (fecha - DATE '2016-01-01') * 24 + hour + 1 AS date_key
FROM raw_crimes
WHERE regexp_full_match(franja_horaria, '0*(1?[0-9]|2[0-3])') AND year(fecha) BETWEEN 2016 AND 2021
  AND isfinite(x) AND isfinite(y)
