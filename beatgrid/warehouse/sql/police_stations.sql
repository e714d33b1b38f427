SELECT nombre AS name, barrio AS neighborhood,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lon END AS x,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lat END AS y
FROM raw_police_stations s
WHERE (SELECT count(*) FROM raw_police_stations other WHERE other.nombre = s.nombre) = 1
  AND (barrio IS NULL OR barrio IN (SELECT neighborhood FROM raw_neighborhoods))
