-- uses: subway_stations, police_stations
WITH sites AS (
    SELECT 'subway' AS kind, source_id::VARCHAR AS site, x, y, 0.001e0 AS radius FROM subway_stations
    UNION SELECT 'police', name, x, y, 0.005e0 FROM police_stations WHERE x IS NOT NULL
)
SELECT kind, site, k::INTEGER AS vertex, x + radius * cos(radians(k * 11.25)) AS x,
       y + radius * sin(radians(k * 11.25)) AS y,
       16 * sin(pi() / 16) * radius * radius * 1e10 AS area_m2
FROM sites, range(32) steps(k)
