WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM panel_lines
), headers AS (
    SELECT file_name, line_text AS header, [lower(f) FOR f IN fields] AS names
    FROM split_lines
    WHERE line_no = 1
), records AS (
    SELECT file_name, line_no, well_quoted AND len(fields) = len(names) AS sound,
           [nullif(fields[list_position(names, wanted)], '')
            FOR wanted IN ['date', 'country/region', 'confirmed', 'deaths', 'recovered']] AS found
    FROM split_lines
    JOIN headers USING (file_name)
    WHERE line_text <> header AND trim(line_text, ' ') <> ''
), kept AS (
    SELECT *, CASE WHEN sound THEN found END AS v FROM records
)
SELECT file_name, line_no,
       try_cast(regexp_extract(v[1], '^\d{4}-\d{2}-\d{2}$') AS DATE) AS report_date,
       v[2] AS country,
       try_cast(regexp_extract(v[3], '^[+-]?[0-9]+$') AS BIGINT) AS confirmed,
       try_cast(regexp_extract(v[4], '^[+-]?[0-9]+$') AS BIGINT) AS deaths,
       try_cast(regexp_extract(v[5], '^[+-]?[0-9]+$') AS BIGINT) AS recovered,
       CASE
           WHEN NOT sound THEN 'malformed'
           WHEN report_date IS NULL THEN 'bad_date'
           WHEN country IS NULL THEN 'no_country'
           WHEN v[3] IS NOT NULL AND coalesce(confirmed, -1) < 0
             OR v[4] IS NOT NULL AND coalesce(deaths, -1) < 0
             OR v[5] IS NOT NULL AND coalesce(recovered, -1) < 0 THEN 'bad_count'
           ELSE 'ok'
       END AS verdict
FROM kept
