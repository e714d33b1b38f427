-- The blocks whose center a neighborhood contains, once per neighborhood.
-- uses: borders
WITH boxes AS (
    SELECT neighborhood, range(floor(min(west) * 1024)::BIGINT, floor(max(east) * 1024)::BIGINT + 1) AS across,
           range(floor(min(south) * 1024)::BIGINT, floor(max(north) * 1024)::BIGINT + 1) AS upward
    FROM borders GROUP BY neighborhood
), centers AS (
    SELECT *, (cell_x + 0.5e0) / 1024 AS x, (cell_y + 0.5e0) / 1024 AS y
    FROM (SELECT neighborhood, unnest(across) AS cell_x FROM boxes)
    JOIN (SELECT neighborhood, unnest(upward) AS cell_y FROM boxes) USING (neighborhood)
), level AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM centers JOIN borders USING (neighborhood) WHERE y BETWEEN south AND north
)
SELECT neighborhood, cell_x, cell_y FROM level GROUP BY ALL
HAVING count(*) FILTER (y < north AND sign(side) = sign(y2 - y1)) % 2 = 1
   AND NOT bool_or(side = 0 AND x BETWEEN west AND east)
