WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM snapshot_lines
), records AS (
    SELECT file_name, line_no, well_quoted AND len(fields) = 15 AS sound,
           fields[1] AS country,
           [f FOR f IN fields[2:5] IF f <> ''] AS given,
           [try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT)::HUGEINT FOR f IN fields[2:5]]
               AS n
    FROM split_lines
    ANTI JOIN (SELECT * FROM snapshot_lines WHERE line_no = 1) USING (file_name, line_text)
    WHERE trim(line_text, ' ') <> ''
)
SELECT file_name, line_no, 'malformed' AS rule_name FROM records WHERE NOT sound
UNION ALL
SELECT file_name, line_no, 'no_country' FROM records WHERE sound AND country = ''
UNION ALL
SELECT file_name, line_no, 'repeated_country' FROM records WHERE sound AND country <> ''
QUALIFY row_number() OVER (PARTITION BY file_name, country ORDER BY line_no) > 1
UNION ALL
SELECT file_name, line_no, 'missing_count' FROM records WHERE sound AND len(given) < 4
UNION ALL
SELECT file_name, line_no, 'bad_count' FROM records WHERE sound AND list_count(n) < len(given)
UNION ALL
SELECT file_name, line_no, 'negative_count' FROM records WHERE sound AND list_min(n) < 0
UNION ALL
SELECT file_name, line_no, 'unbalanced' FROM records WHERE sound AND n[1] <> n[2] + n[3] + n[4]
