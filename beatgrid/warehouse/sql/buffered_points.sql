-- The points of reports with each site's point whose buffer holds them. In polar coordinates, a regular
-- 32-gon is where the distance, projected on the normal of the nearest side, stays below the apothem.
-- uses: reports
WITH sites AS (
    SELECT 'subway' AS kind, lon AS site_x, lat AS site_y, 0.001e0 AS radius FROM raw_subway_stations
    UNION SELECT 'police', lon, lat, 0.005e0 FROM raw_police_stations
    UNION SELECT 'school', lon, lat, 0.001e0 FROM raw_school_paths
)
SELECT kind, site_x, site_y, x, y, sqrt((x - site_x) * (x - site_x) + (y - site_y) * (y - site_y)) AS distance,
       16 * sin(pi() / 16) * radius * radius * 1e10 AS buffer_m2
FROM (SELECT DISTINCT x, y FROM reports) JOIN sites ON x BETWEEN site_x - radius AND site_x + radius
WHERE CASE WHEN abs(y - site_y) < radius
           THEN distance * cos((atan2(y - site_y, x - site_x) + 2 * pi()) % (pi() / 16) - pi() / 32)
               < radius * cos(pi() / 32) END
