WITH county_days AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), spans AS (
    SELECT county_id, min(report_date) AS first_date, max(max(report_date)) OVER () AS last_date
    FROM county_days
    GROUP BY county_id
), calendar AS (
    SELECT county_id,
           unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS report_date
    FROM spans
), carried AS (
    SELECT county_id, report_date, report_id IS NOT NULL AS reported,
           last_value(confirmed IGNORE NULLS) OVER series AS confirmed,
           last_value(deaths IGNORE NULLS) OVER series AS deaths
    FROM calendar
    LEFT JOIN county_days USING (county_id, report_date)
    WINDOW series AS (PARTITION BY county_id ORDER BY report_date)
)
SELECT *,
       confirmed - lag(confirmed) OVER series AS new_cases,
       deaths - lag(deaths) OVER series AS new_deaths
FROM carried
WINDOW series AS (PARTITION BY county_id ORDER BY report_date)
