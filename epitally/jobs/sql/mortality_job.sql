SELECT continent,
       sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths,
       round((sum(deaths) / nullif(sum(confirmed), 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS continent_death_pct
FROM country_daily
JOIN country_profile USING (country)
GROUP BY continent
