-- uses: raw_crimes, facts
WITH fates AS (
    SELECT layout, CASE
        WHEN NOT regexp_full_match(franja_horaria, '[0-9]+') THEN 'junk_hour'
        WHEN sd_point THEN 'sd_point'
        WHEN franja_horaria IS NULL OR try_cast(franja_horaria AS DOUBLE) > 23 THEN 'no_hour'
        WHEN fecha IS NULL OR year(fecha) NOT BETWEEN 2016 AND 2021 THEN 'no_date'
        WHEN isfinite(x) AND isfinite(y) THEN 'loaded'
        ELSE 'no_point' END AS fate
    FROM raw_crimes
)
SELECT layout, fate, count(*) AS source_rows,
       CASE WHEN fate = 'loaded' THEN (SELECT count(*) FROM facts WHERE facts.layout = fates.layout) ELSE 0 END AS facts
FROM fates GROUP BY layout, fate
