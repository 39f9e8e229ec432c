WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), starts AS (
    SELECT country, min(report_date) AS day_zero FROM country_days WHERE confirmed >= 100
    GROUP BY country
), rates AS (
    SELECT continent, (report_date - day_zero)::INTEGER AS outbreak_day,
           confirmed / population * 1000 AS rate
    FROM country_days
    JOIN starts USING (country)
    JOIN country_profile USING (country)
    WHERE confirmed IS NOT NULL AND population > 0 AND report_date >= day_zero
)
SELECT continent, outbreak_day, count(*) AS country_count,
       quantile_cont(rate, 0.25) AS q1_per_1000,
       quantile_cont(rate, 0.5) AS median_per_1000,
       quantile_cont(rate, 0.75) AS q3_per_1000
FROM rates
GROUP BY ALL
