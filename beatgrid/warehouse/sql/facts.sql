-- Each report once for every subtype with its description, or else once.
-- uses: reports, dim_crime_subtype
SELECT row_number() OVER () AS fact_no, r.* EXCLUDE (type, subtype),
       CASE WHEN r.subtype IS NULL THEN r.type ELSE s.type END AS type, s.description AS subtype
FROM reports r LEFT JOIN dim_crime_subtype s ON s.description = r.subtype
