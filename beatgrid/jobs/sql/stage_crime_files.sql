WITH records AS (
    SELECT *, regexp_replace(line_text, '\r\z', '') AS record FROM raw_crime_lines WHERE line_no != 1
), split AS (
    SELECT *, regexp_full_match(record, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM records
), named AS (
    SELECT *, CASE layout WHEN 1 THEN list_select(fields, [1, 2, 3, 4, 5, 9, 10])
                          ELSE list_select(fields, [1, 5, 6, 7, 8, 12, 13]) END AS kept
    FROM split
), checked AS (
    SELECT *, coalesce(well_quoted AND len(fields) = CASE layout WHEN 1 THEN 10 WHEN 2 THEN 14 END
        AND (kept[2] IS NULL OR strftime(try_cast(kept[2] AS DATE), '%Y-%m-%d') = kept[2]
                AND kept[2] SIMILAR TO '.{10}' AND kept[2] >= '0001')
        AND CASE layout
            WHEN 1 THEN (fields[1] IS NULL OR fields[1] SIMILAR TO '[+-]?[0-9]+'
                    AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
                AND list_bool_and([f IS NULL OR f SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
                                   AND isfinite(try_cast(f AS DOUBLE)) IS TRUE FOR f IN fields[9:10]])
            ELSE list_bool_and([f IS NULL OR f SIMILAR TO '[+-]?[0-9]+' AND try_cast(f AS INTEGER) IS NOT NULL
                                FOR f IN [fields[2], fields[14]]]) END, false) AS accepted,
           CASE WHEN accepted THEN kept END AS shown
    FROM named
)
SELECT file_name, line_no, layout, accepted, shown[1] AS source_id, shown[2]::DATE AS fecha, shown[3] AS franja_horaria,
       shown[4] AS tipo_delito, shown[5] AS subtipo_delito, shown[6] AS lat, shown[7] AS lon
FROM checked
