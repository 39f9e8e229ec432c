WITH newest AS (
    SELECT * FROM county_daily
    WHERE confirmed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY county_id ORDER BY report_date DESC, received_at DESC, report_id DESC) = 1
)
SELECT province_state,
       count(*) AS county_count,
       sum(confirmed)::BIGINT AS confirmed,
       sum(deaths)::BIGINT AS deaths,
       min(report_date) AS oldest_date,
       max(report_date) AS newest_date
FROM newest
GROUP BY province_state
