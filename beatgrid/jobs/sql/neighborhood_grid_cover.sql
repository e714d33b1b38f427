-- An edge touches a cell of its bounding box unless all four corners lie on one side of it.
-- uses: borders, city_blocks
WITH corners AS (
    SELECT *, (x2 - x1) * ((cell_y + dy) / 1024 - y1) - (y2 - y1) * ((cell_x + dx) / 1024 - x1) AS side
    FROM (SELECT *, unnest(range(ceil(south * 1024)::BIGINT - 1, floor(north * 1024)::BIGINT + 1)) AS cell_y
          FROM (SELECT *, unnest(range(ceil(west * 1024)::BIGINT - 1, floor(east * 1024)::BIGINT + 1)) AS cell_x
              FROM borders)),
         range(2) across(dx), range(2) upward(dy)
), touched AS (
    SELECT DISTINCT neighborhood, cell_x, cell_y FROM corners
    GROUP BY neighborhood, cell_x, cell_y, x1, y1, x2, y2 HAVING min(side) <= 0 AND max(side) >= 0
)
SELECT *, false AS interior FROM touched
UNION ALL SELECT *, true FROM (FROM city_blocks EXCEPT FROM touched)
