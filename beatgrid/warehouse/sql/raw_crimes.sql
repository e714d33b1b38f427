-- Both layouts under common names, with coordinates as numbers where they are any.
SELECT 1 AS layout, id::VARCHAR AS source_id, fecha, franja_horaria, tipo_delito, subtipo_delito, barrio,
       NULL::VARCHAR AS uso_armas, false AS sd_point, lon AS x, lat AS y
FROM raw_crimes_v1
UNION ALL
SELECT 2, id_mapa, fecha, franja_horaria, tipo_delito, subtipo_delito, barrio, uso_armas, lat = 'SD' OR lon = 'SD',
       CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(lon) AS DOUBLE) END,
       CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(lat) AS DOUBLE) END
FROM raw_crimes_v2
