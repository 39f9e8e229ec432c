WITH openings AS (
    SELECT * FROM (SELECT DISTINCT * FROM country_daily WHERE country IS NOT NULL)
    WINDOW arrivals AS (PARTITION BY country, report_date ORDER BY received_at, report_id)
    QUALIFY row_number() OVER arrivals = 1
         OR confirmed IS DISTINCT FROM lag(confirmed) OVER arrivals
         OR deaths IS DISTINCT FROM lag(deaths) OVER arrivals
         OR recovered IS DISTINCT FROM lag(recovered) OVER arrivals
)
SELECT country, report_date, (row_number() OVER arrivals)::INTEGER AS version_no,
       confirmed, deaths, recovered,
       received_at AS valid_from,
       lead(received_at) OVER arrivals AS valid_to
FROM openings
WINDOW arrivals AS (PARTITION BY country, report_date ORDER BY received_at, report_id)
