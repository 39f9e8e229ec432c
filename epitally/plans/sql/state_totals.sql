SELECT province_state,
       sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths
FROM county_daily
GROUP BY province_state
