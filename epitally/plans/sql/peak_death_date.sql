WITH measures AS (
    SELECT 'deaths' AS measure_name, report_date, deaths AS peak_value FROM global_daily
    UNION ALL
    SELECT 'new_deaths', report_date, new_deaths FROM global_daily
)
SELECT * FROM measures
QUALIFY row_number() OVER (
    PARTITION BY measure_name ORDER BY peak_value DESC NULLS LAST, report_date) = 1
