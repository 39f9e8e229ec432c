WITH months AS (
    SELECT county_id, date_trunc('month', report_date)::DATE AS month_start, max(deaths) AS toll
    FROM county_daily
    GROUP BY ALL
), compared AS (
    SELECT *, lag(toll) OVER (PARTITION BY county_id ORDER BY month_start) AS earlier FROM months
)
SELECT county_id, month_start, toll AS monthly_deaths, earlier AS previous_month_deaths,
       round(((toll - earlier) / nullif(earlier, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS death_growth_rate
FROM compared
