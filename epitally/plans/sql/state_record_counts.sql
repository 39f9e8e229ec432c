SELECT province_state, count(*) AS record_count FROM county_daily GROUP BY province_state
