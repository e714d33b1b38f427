-- uses: facts, calendar
WITH slots AS (SELECT daynbweek, time_range, is_weekend, count(*) AS dates FROM calendar GROUP BY ALL),
counts AS (SELECT type AS of_type, isodow(fecha) AS day, hour, count(*) AS n FROM facts GROUP BY ALL)
SELECT type, daynbweek, time_range, is_weekend, coalesce(n, 0) AS crimes_count, crimes_count / total AS share,
       crimes_count / dates AS per_day
FROM (SELECT type, count(*) AS total FROM facts GROUP BY type) JOIN slots ON true
LEFT JOIN counts ON of_type IS NOT DISTINCT FROM type AND day = daynbweek AND hour = time_range
