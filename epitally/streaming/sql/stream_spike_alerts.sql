WITH scored AS (
    SELECT report_id, country, report_date, new_cases,
           count(*) OVER history AS history_count,
           avg(new_cases) OVER history AS history_mean,
           (new_cases - history_mean) / nullif(stddev_samp(new_cases) OVER history, 0) AS z
    FROM (SELECT DISTINCT * FROM country_daily WHERE country IS NOT NULL AND new_cases IS NOT NULL)
    WINDOW history AS (
        PARTITION BY country ORDER BY received_at, report_id
        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY history_count >= 7 AND min(new_cases) OVER history < max(new_cases) OVER history
)
SELECT * EXCLUDE (z), round((z)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS z_score
FROM scored
WHERE z_score > 2
