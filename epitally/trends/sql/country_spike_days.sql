WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), scored AS (
    SELECT country, report_date, new_cases,
           avg(new_cases) OVER (PARTITION BY country) AS mean_new_cases,
           stddev_samp(new_cases) OVER (PARTITION BY country) AS std_new_cases,
           (new_cases - mean_new_cases) / nullif(std_new_cases, 0) AS z
    FROM country_days
)
SELECT * EXCLUDE (z), round((z)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS z_score
FROM scored
WHERE z_score > 2
