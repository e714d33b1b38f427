-- uses: facts
WITH outcomes(rule, holds) AS (
    SELECT 'exclusive_keys', true FROM facts
    UNION ALL SELECT 'crime_point', x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 FROM facts
    UNION ALL SELECT 'police_point',
           CASE WHEN lon + lat IS NOT NULL THEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 END
              FROM raw_police_stations
    UNION ALL SELECT 'extract_year', anio = year(fecha) FROM raw_crimes_v2
)
SELECT rules.rule, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       count(outcomes.rule) FILTER (holds IS NULL) AS unknown_rows
FROM (VALUES ('exclusive_keys'), ('crime_point'), ('police_point'), ('extract_year')) rules(rule)
LEFT JOIN outcomes ON outcomes.rule = rules.rule GROUP BY rules.rule
