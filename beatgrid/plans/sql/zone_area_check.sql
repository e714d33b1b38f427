-- uses: shape_sizes
SELECT neighborhood, commune, perimeter, area, area / 1e6 AS area_km2, square_degrees * 1e10 AS geom_area_m2
FROM raw_neighborhoods LEFT JOIN shape_sizes ON layer = 'neighborhood' AND name = neighborhood
