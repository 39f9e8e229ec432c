WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), windowed AS (
    SELECT continent, new_cases, report_date - unnest(range(7))::INTEGER AS window_start
    FROM country_days
    JOIN country_profile USING (country)
    WHERE new_cases IS NOT NULL
)
SELECT continent, window_start, window_start + 6 AS window_end,
       sum(new_cases)::BIGINT AS new_cases,
       count(*) AS report_count
FROM windowed
GROUP BY continent, window_start
