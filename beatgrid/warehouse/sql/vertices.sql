-- Every vertex of every commune and neighborhood, with the vertex that follows it in its ring.
WITH outlines AS (
    SELECT 'commune' AS layer, commune::VARCHAR AS name, multipolygon FROM raw_communes
    UNION ALL SELECT 'neighborhood', neighborhood, multipolygon FROM raw_neighborhoods
), bracketed AS (
    SELECT layer, name, multipolygon ILIKE '%MULTI%' AS multi,
           regexp_extract(multipolygon, '(?s)\(.*') AS lists,
           translate(regexp_replace(lists, '([^\s(),]+)\s+([^\s(),]+)', '[\1,\2]', 'g'), '()', '[]') AS body
    FROM outlines WHERE regexp_matches(multipolygon, '(?i)^\s*(MULTI)?POLYGON\s*\(')
), shapes AS (
    SELECT layer, name, try_cast(CASE WHEN multi THEN body ELSE '[' || body || ']' END AS DOUBLE[][][][]) AS shape
    FROM bracketed
), polygons AS (
    SELECT layer, name, generate_subscripts(shape, 1)::INTEGER AS polygon_no, unnest(shape) AS polygon FROM shapes
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1)::INTEGER AS ring_no, unnest(polygon) AS ring
    FROM polygons
), points AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS vertex_no, unnest(ring) AS point FROM rings
)
SELECT * EXCLUDE (point), point[1] AS x1, point[2] AS y1, first(point[1]) OVER ring AS x0,
       first(point[2]) OVER ring AS y0,
       coalesce(lead(point[1]) OVER ring, x0) AS x2, coalesce(lead(point[2]) OVER ring, y0) AS y2
FROM points
WINDOW ring AS (PARTITION BY layer, name, polygon_no, ring_no ORDER BY vertex_no)
