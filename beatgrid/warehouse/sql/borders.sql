-- The edges of the neighborhoods.
-- uses: vertices
SELECT name AS neighborhood, x1, y1, x2, y2, least(x1, x2) AS west, greatest(x1, x2) AS east,
       least(y1, y2) AS south, greatest(y1, y2) AS north
FROM vertices WHERE layer = 'neighborhood'
