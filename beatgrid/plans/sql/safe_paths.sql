-- uses: path_safety_ranking
SELECT count(*) FILTER (rating = 'safe') AS safe_paths, count(*) FILTER (rating = 'unsafe') AS unsafe_paths,
       count(*) FILTER (rating = 'dangerous') AS dangerous_paths
FROM path_safety_ranking HAVING count(*) > 0
