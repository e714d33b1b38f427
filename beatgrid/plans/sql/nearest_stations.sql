-- The points of reports with their nearest police station.
-- uses: reports, police_stations
SELECT x, y, best.name AS name, best.neighborhood AS neighborhood, sqrt(best.squared) AS distance
FROM (
    SELECT p.x, p.y,
           min({squared: (p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y), name: name,
                   neighborhood: neighborhood}) AS best
    FROM (SELECT DISTINCT x, y FROM reports) p, police_stations s WHERE s.x IS NOT NULL GROUP BY p.x, p.y
)
