-- uses: boundary_rings, reports
WITH windows AS (
    SELECT name::BIGINT AS commune, min(min_x) AS west, min(min_y) AS south, max(max_x) AS east, max(max_y) AS north
    FROM boundary_rings WHERE layer = 'commune' GROUP BY name
)
SELECT commune, count(report_no) AS reports, min(fecha) AS first_date, max(fecha) AS last_date
FROM windows LEFT JOIN reports ON x BETWEEN west AND east AND y BETWEEN south AND north GROUP BY commune
