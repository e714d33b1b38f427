WITH labels(table_name, missing_value) AS (
    SELECT 'raw_police_stations', barrio FROM raw_police_stations
    UNION ALL SELECT 'raw_school_paths', barrio FROM raw_school_paths
    UNION ALL SELECT 'raw_crimes_v1', barrio FROM raw_crimes_v1
    UNION ALL SELECT 'raw_crimes_v2', barrio FROM raw_crimes_v2
), unmatched AS (
    FROM labels ANTI JOIN raw_neighborhoods ON neighborhood = missing_value
    UNION ALL SELECT 'raw_neighborhoods', commune::VARCHAR FROM raw_neighborhoods ANTI JOIN raw_communes USING (commune)
)
SELECT *, count(*) AS orphan_rows FROM unmatched WHERE missing_value IS NOT NULL GROUP BY ALL
