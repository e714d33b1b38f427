-- uses: reports
SELECT fecha, hour, x, y, type, subtype, count(*) AS reports, count(DISTINCT layout || ':' || source_id) AS ids
FROM reports GROUP BY ALL HAVING count(*) > 1
