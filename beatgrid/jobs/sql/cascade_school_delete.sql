-- uses: schools, borders
WITH level AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM (SELECT DISTINCT x, y FROM schools) JOIN borders ON y BETWEEN south AND north
), in_city AS (
    SELECT x, y FROM level GROUP BY x, y, neighborhood
    HAVING count(*) FILTER (y < north AND sign(side) = sign(y2 - y1)) % 2 = 1
       AND NOT bool_or(side = 0 AND x BETWEEN west AND east)
)
SELECT path_id, cue, name FROM schools SEMI JOIN in_city USING (x, y) WHERE linked
UNION ALL SELECT listed_path_id, NULL, NULL FROM schools WHERE NOT linked
