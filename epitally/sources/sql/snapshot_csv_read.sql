WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM snapshot_lines
), records AS (
    SELECT [nullif(f, '') FOR f IN fields] AS v
    FROM split_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT v[1] AS country, v[2] AS confirmed, v[3] AS deaths, v[4] AS recovered, v[5] AS active,
       v[6] AS new_cases, v[7] AS new_deaths, v[8] AS new_recovered,
       v[9] AS deaths_per_100_cases, v[10] AS recovered_per_100_cases,
       v[11] AS deaths_per_100_recovered, v[12] AS confirmed_last_week, v[13] AS week_change,
       v[14] AS week_pct_increase, v[15] AS who_region
FROM records
