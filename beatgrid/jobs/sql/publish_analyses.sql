-- uses: zone_area_check, commune_trend, type_breakdown_peak_year, station_year_density, station_zone_difference
-- uses: line_zone_difference, cum_share_station, cum_share_line, yoy_change, monthly_deviation, hourly_hotspots
-- uses: police_distance_by_neighborhood, police_zone_difference, safe_paths
SELECT 'zone_area_check' AS analysis, count(*) AS row_count FROM zone_area_check
UNION ALL SELECT 'commune_trend', count(*) FROM commune_trend
UNION ALL SELECT 'type_breakdown_peak_year', count(*) FROM type_breakdown_peak_year
UNION ALL SELECT 'station_year_density', count(*) FROM station_year_density
UNION ALL SELECT 'station_zone_difference', count(*) FROM station_zone_difference
UNION ALL SELECT 'line_zone_difference', count(*) FROM line_zone_difference
UNION ALL SELECT 'cum_share_station', count(*) FROM cum_share_station
UNION ALL SELECT 'cum_share_line', count(*) FROM cum_share_line
UNION ALL SELECT 'yoy_change', count(*) FROM yoy_change
UNION ALL SELECT 'monthly_deviation', count(*) FROM monthly_deviation
UNION ALL SELECT 'hourly_hotspots', count(*) FROM hourly_hotspots
UNION ALL SELECT 'police_distance_by_neighborhood', count(*) FROM police_distance_by_neighborhood
UNION ALL SELECT 'police_zone_difference', count(*) FROM police_zone_difference
UNION ALL SELECT 'safe_paths', count(*) FROM safe_paths
