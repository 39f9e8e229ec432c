SELECT *,
       round((recovered / nullif(confirmed, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS recovery_pct
FROM country_daily
