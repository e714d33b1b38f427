-- The points of reports with each path zone that holds them.
-- uses: buffered_points, schools
SELECT p.x, p.y, path_id, neighborhood, count(*) AS schools
FROM buffered_points p JOIN schools s ON kind = 'school' AND site_x = s.x AND site_y = s.y WHERE linked GROUP BY ALL
