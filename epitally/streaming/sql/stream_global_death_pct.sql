WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT report_date,
       count(*) AS country_count,
       sum(confirmed)::BIGINT AS global_confirmed,
       sum(deaths)::BIGINT AS global_deaths,
       round((sum(deaths) / nullif(sum(confirmed), 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS global_death_pct
FROM country_days
GROUP BY report_date
