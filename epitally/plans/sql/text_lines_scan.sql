WITH records AS (
    SELECT string_split(line_text, ',') AS fields
    FROM snapshot_lines
    ANTI JOIN (SELECT * FROM snapshot_lines WHERE line_no = 1) USING (file_name, line_text)
    WHERE line_text <> ''
)
SELECT fields[1] AS country,
       try_cast(regexp_extract(trim(fields[2], ' '), '^[+-]?[0-9]+$') AS BIGINT) AS confirmed,
       try_cast(regexp_extract(trim(fields[3], ' '), '^[+-]?[0-9]+$') AS BIGINT) AS deaths
FROM records
