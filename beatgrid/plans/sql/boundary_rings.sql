-- uses: vertices
SELECT layer, name, polygon_no, ring_no, count(*)::INTEGER AS vertices,
       abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) / 2 AS area,
       sum(sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))) AS length,
       sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) < 0 AS clockwise,
       min(x1) AS min_x, min(y1) AS min_y, max(x1) AS max_x, max(y1) AS max_y
FROM vertices GROUP BY layer, name, polygon_no, ring_no
