-- uses: facts, located_points
SELECT (2 - grouping(commune) - grouping(neighborhood))::INTEGER AS place_level,
       (2 - grouping(year) - grouping(month))::INTEGER AS time_level,
       (2 - grouping(type) - grouping(subtype))::INTEGER AS type_level,
       commune, neighborhood, year, month, type, subtype, count(*) AS crimes_count
FROM (SELECT *, month(fecha)::INTEGER AS month FROM facts)
JOIN located_points USING (x, y) JOIN raw_neighborhoods USING (neighborhood)
GROUP BY ROLLUP (commune, neighborhood), ROLLUP (year, month), ROLLUP (type, subtype) HAVING count(*) > 0
