SELECT cue, school_name AS name, barrio AS neighborhood,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lon END AS x,
       CASE WHEN isfinite(lon) AND isfinite(lat) THEN lat END AS y,
       cue IS NOT NULL AND school_name IS NOT NULL AS linked,
       CASE WHEN linked THEN s.path_id END AS path_id, s.path_id AS listed_path_id
FROM raw_school_paths s
WHERE (SELECT count(*) FROM raw_school_paths other WHERE other.cue = s.cue AND other.school_name = s.school_name) <= 1
  AND (barrio IS NULL OR barrio IN (SELECT neighborhood FROM raw_neighborhoods))
