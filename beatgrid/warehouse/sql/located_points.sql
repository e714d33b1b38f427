-- The points of reports and subway stations with each neighborhood that contains them: a ray going east
-- crosses its border an odd number of times, and the point is on no edge.
-- uses: reports, borders
WITH points AS (
    SELECT x, y FROM reports UNION SELECT lon, lat FROM raw_subway_stations WHERE isfinite(lon) AND isfinite(lat)
), level AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side FROM points JOIN borders ON y BETWEEN south AND north
)
SELECT x, y, neighborhood FROM level GROUP BY ALL
HAVING count(*) FILTER (y < north AND sign(side) = sign(y2 - y1)) % 2 = 1
   AND NOT bool_or(side = 0 AND x BETWEEN west AND east)
