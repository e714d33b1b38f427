-- uses: reports, subway_stations
WITH nearest AS (
    SELECT report_no, type, min(sqrt((r.x - s.x) * (r.x - s.x) + (r.y - s.y) * (r.y - s.y))) AS distance
    FROM reports r, subway_stations s GROUP BY ALL
), bands AS (
    SELECT type, CASE WHEN distance >= 0.01 THEN 10 ELSE floor(distance / 0.001e0)::INTEGER END AS band,
           count(*) AS reports
    FROM nearest GROUP BY ALL
)
SELECT *, sum(reports) OVER (PARTITION BY type ORDER BY band)
       / sum(reports) OVER (PARTITION BY type) AS cumulative_share
FROM bands
