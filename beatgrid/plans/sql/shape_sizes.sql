-- The parts and the area of every shape that is not empty.
-- uses: boundary_rings
SELECT layer, name, max(polygon_no) AS polygons, count(*)::INTEGER AS rings, sum(vertices)::INTEGER AS vertices,
       sum(CASE WHEN ring_no = 1 THEN area ELSE -area END) AS square_degrees
FROM boundary_rings GROUP BY layer, name
