WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), counted AS (
    SELECT * FROM country_days WHERE confirmed IS NOT NULL
), newest AS (
    SELECT * FROM counted QUALIFY report_date = max(report_date) OVER (PARTITION BY country)
)
SELECT n.country, n.report_date, n.confirmed, n.deaths, n.recovered,
       n.confirmed - n.deaths - n.recovered AS active,
       old.confirmed AS confirmed_last_week,
       n.confirmed - old.confirmed AS week_change,
       week_change / nullif(old.confirmed, 0) * 100 AS week_pct_increase
FROM newest n
ASOF LEFT JOIN counted old ON old.country = n.country AND old.report_date <= n.report_date - 7
