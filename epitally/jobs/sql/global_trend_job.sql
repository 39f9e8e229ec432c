WITH months AS (
    SELECT year(report_date)::INTEGER AS report_year,
           month(report_date)::INTEGER AS report_month,
           max(deaths) AS toll
    FROM global_daily
    GROUP BY ALL
), compared AS (
    SELECT *, lag(toll) OVER (ORDER BY report_year, report_month) AS earlier FROM months
)
SELECT report_year, report_month, toll AS monthly_deaths, earlier AS previous_month_deaths,
       round(((toll - earlier) / nullif(earlier, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS death_growth_rate
FROM compared
