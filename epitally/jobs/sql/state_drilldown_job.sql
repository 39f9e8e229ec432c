SELECT province_state,
       sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths,
       count(*) AS record_count,
       row_number() OVER (ORDER BY sum(confirmed) DESC NULLS LAST, province_state NULLS FIRST)
           AS sort_position
FROM county_daily
GROUP BY province_state
