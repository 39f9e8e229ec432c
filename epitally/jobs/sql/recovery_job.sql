WITH shares AS (
    SELECT *,
           round((recovered / nullif(confirmed, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
               AS recovery_pct,
           row_number() OVER (PARTITION BY country ORDER BY report_date, received_at, report_id)
               AS place
    FROM country_daily
)
SELECT * EXCLUDE (place),
       round(avg(round(recovery_pct * 100)) OVER last_seven) / 100 AS rolling_recovery_avg,
       lag(recovered) OVER series AS previous_recovered,
       recovered - lag(recovered) OVER series AS recovery_growth
FROM shares
WINDOW series AS (PARTITION BY country ORDER BY place),
       last_seven AS (PARTITION BY country ORDER BY place ROWS 6 PRECEDING)
