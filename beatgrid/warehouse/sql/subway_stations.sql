-- uses: located_points
SELECT id AS source_id, neighborhood, row_number() OVER (ORDER BY s.id, neighborhood) AS id, station, line, x, y
FROM raw_subway_stations s JOIN located_points ON x = lon AND y = lat
