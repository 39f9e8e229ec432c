WITH split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM snapshot_lines
), records AS (
    SELECT [nullif(f, '') FOR f IN fields] AS texts,
           [try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT) FOR f IN fields] AS counts,
           [try_cast(regexp_extract(f, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR f IN fields] AS ratios
    FROM split_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT texts[1] AS country,
       coalesce(counts[2], 0) AS confirmed, coalesce(counts[3], 0) AS deaths,
       coalesce(counts[4], 0) AS recovered, coalesce(counts[5], 0) AS active,
       counts[6] AS new_cases, counts[7] AS new_deaths, counts[8] AS new_recovered,
       ratios[9] AS deaths_per_100_cases, ratios[10] AS recovered_per_100_cases,
       ratios[11] AS deaths_per_100_recovered, counts[12] AS confirmed_last_week,
       counts[13] AS week_change, ratios[14] AS week_pct_increase, texts[15] AS who_region
FROM records
