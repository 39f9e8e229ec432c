WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM snapshot_lines
), accepted AS (
    SELECT file_name, line_no, fields[1] AS country,
           [coalesce(try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT), 0) FOR f IN fields]
               AS n
    FROM split_lines
    WHERE line_no <> 1 AND NOT starts_with(line_text, 'Country/Region,')
      AND well_quoted AND len(fields) = 15 AND fields[1] <> ''
)
SELECT country, n[2] AS confirmed, n[3] AS deaths, n[4] AS recovered, n[5] AS active,
       file_name, line_no
FROM accepted
QUALIFY row_number() OVER (PARTITION BY country ORDER BY file_name DESC, line_no DESC) = 1
