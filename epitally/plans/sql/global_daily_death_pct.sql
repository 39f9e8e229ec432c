SELECT report_date,
       sum(confirmed)::BIGINT AS global_confirmed,
       sum(deaths)::BIGINT AS global_deaths,
       round((sum(deaths) / nullif(sum(confirmed), 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS global_death_pct
FROM country_daily
GROUP BY report_date
