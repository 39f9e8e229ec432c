WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT country,
       date_trunc('month', report_date)::DATE AS month_start,
       count(*) AS day_count,
       exp(regr_slope(ln(new_cases), day(report_date) - 1)) AS daily_factor,
       exp(regr_intercept(ln(new_cases), day(report_date) - 1)) AS start_level
FROM country_days
WHERE new_cases > 0
GROUP BY country, month_start
HAVING count(*) >= 7
