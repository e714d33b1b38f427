WITH keys(rule, key_value) AS (
    SELECT 'raw_communes.commune', commune::VARCHAR FROM raw_communes
    UNION ALL SELECT 'raw_neighborhoods.neighborhood', neighborhood FROM raw_neighborhoods
    UNION ALL SELECT 'raw_subway_stations.id', id::VARCHAR FROM raw_subway_stations
    UNION ALL SELECT 'raw_police_stations.id', id::VARCHAR FROM raw_police_stations
    UNION ALL SELECT 'raw_police_stations.nombre', nombre FROM raw_police_stations
    UNION ALL SELECT 'raw_crimes_v1.id', id::VARCHAR FROM raw_crimes_v1
    UNION ALL SELECT 'raw_crimes_v2.id_mapa', id_mapa FROM raw_crimes_v2
    UNION ALL SELECT 'raw_school_paths.cue_name', cue || '|' || school_name AS pair
    FROM raw_school_paths WHERE pair IS NOT NULL
)
SELECT rule, key_value, count(*) AS row_count
FROM keys GROUP BY rule, key_value HAVING count(*) > 1 OR key_value IS NULL
