-- uses: reports, located_points
WITH compared AS (
    SELECT neighborhood, CASE
        WHEN barrio IS NULL THEN 1
        WHEN barrio = neighborhood THEN 2
        WHEN upper(trim(barrio, ' ')) = upper(trim(neighborhood, ' ')) THEN 3
        WHEN upper(trim(barrio, ' ')) IN (SELECT upper(trim(n.neighborhood, ' ')) FROM raw_neighborhoods n) THEN 4
        ELSE 5 END AS fit
    FROM reports LEFT JOIN located_points USING (x, y)
)
SELECT neighborhood, count(*) AS reports, count(*) FILTER (fit = 1) AS unlabelled, count(*) FILTER (fit = 2) AS same,
       count(*) FILTER (fit = 3) AS respelled, count(*) FILTER (fit = 4) AS elsewhere,
       count(*) FILTER (fit = 5) AS unrecognized
FROM compared GROUP BY neighborhood
