WITH records AS (
    SELECT string_split(line_text, ',') AS fields
    FROM snapshot_lines
    ANTI JOIN (SELECT * FROM snapshot_lines WHERE line_no = 1) USING (file_name, line_text)
    WHERE line_text <> ''
), totals AS (
    SELECT fields[1] AS country,
           sum(try_cast(regexp_extract(trim(fields[2], ' '), '^[+-]?[0-9]+$') AS BIGINT)) AS cases,
           sum(try_cast(regexp_extract(trim(fields[3], ' '), '^[+-]?[0-9]+$') AS BIGINT)) AS deaths
    FROM records
    GROUP BY ALL
)
SELECT country, cases::BIGINT AS total_confirmed, deaths::BIGINT AS total_deaths,
       round_even((deaths / nullif(cases, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS death_pct
FROM totals
