WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM panel_lines
), headers AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM split_lines
    WHERE line_no = 1
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
    FROM split_lines
    ANTI JOIN (SELECT * FROM panel_lines WHERE line_no = 1) USING (file_name, line_text)
), typed AS (
    SELECT *,
           try_cast(regexp_extract(cell, '^[+-]?[0-9]+$') AS BIGINT) AS as_bigint,
           try_cast(regexp_extract(cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
               AS as_double,
           try_cast(regexp_extract(cell, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS as_date
    FROM cells
    WHERE cell <> ''
)
SELECT file_name, column_no::INTEGER AS column_no, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(as_bigint) THEN 'bigint'
           WHEN count(as_double) THEN 'double'
           WHEN count(as_date) THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS filled_count
FROM headers
LEFT JOIN typed USING (file_name, column_no)
GROUP BY ALL
