-- uses: raw_crimes, stage_crime_files, borders
WITH changes AS (
    SELECT *, layout = 2 AND (lat = 'SD' OR lon = 'SD') AS sd_point,
           CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(lon) AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(lat) AS DOUBLE) END AS y
    FROM stage_crime_files WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY layout, source_id ORDER BY file_name DESC, line_no DESC) = 1
), cleaned AS (
    FROM (
        SELECT *, false AS later FROM raw_crimes
        UNION ALL BY NAME SELECT *, true AS later FROM raw_crimes ANTI JOIN changes USING (layout, source_id)
        UNION ALL BY NAME SELECT *, true AS later FROM changes
    ) WHERE (NOT regexp_full_match(franja_horaria, '[0-9]+') OR sd_point) IS NOT TRUE
), members AS (
    SELECT DISTINCT later, tipo_delito AS parent, subtipo_delito FROM cleaned WHERE tipo_delito IS NOT NULL
), loaded AS (
    SELECT later, x, y, year(fecha)::INTEGER AS year,
           CASE WHEN subtipo_delito IS NULL THEN tipo_delito ELSE parent END AS type
    FROM cleaned LEFT JOIN members USING (later, subtipo_delito)
    WHERE regexp_full_match(franja_horaria, '0*(1?[0-9]|2[0-3])') AND year(fecha) BETWEEN 2016 AND 2021
      AND isfinite(x) AND isfinite(y)
), level AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM (SELECT DISTINCT x, y FROM loaded) JOIN borders ON y BETWEEN south AND north
), located AS (
    SELECT x, y, neighborhood FROM level GROUP BY ALL
    HAVING count(*) FILTER (y < north AND sign(side) = sign(y2 - y1)) % 2 = 1
       AND NOT bool_or(side = 0 AND x BETWEEN west AND east)
), counted AS (
    SELECT neighborhood, year, type, count(*) FILTER (NOT later) AS facts_before, count(*) FILTER (later) AS facts_after
    FROM loaded LEFT JOIN located USING (x, y) GROUP BY ALL
)
SELECT *, CASE WHEN neighborhood IS NOT NULL
               THEN nullif(sum(facts_after) OVER (PARTITION BY neighborhood, year), 0)::BIGINT END AS mart_count
FROM counted
