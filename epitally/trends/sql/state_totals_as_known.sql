WITH reports AS (
    SELECT * FROM county_daily WHERE confirmed IS NOT NULL
), counties AS (
    SELECT month_end, county_id,
           last(province_state ORDER BY report_date, received_at, report_id) AS province_state,
           last(confirmed ORDER BY report_date, received_at, report_id) AS final_total,
           last(confirmed ORDER BY report_date, received_at, report_id)
               FILTER (epoch_us(received_at) < epoch_us((month_end + 1)::TIMESTAMP)) AS known_total
    FROM (SELECT DISTINCT last_day(report_date) AS month_end FROM reports)
    JOIN reports ON report_date <= month_end
    GROUP BY month_end, county_id
)
SELECT month_end, province_state,
       count(known_total) AS known_counties,
       coalesce(sum(known_total), 0)::BIGINT AS known_confirmed,
       count(*) AS final_counties,
       sum(final_total)::BIGINT AS final_confirmed
FROM counties
GROUP BY month_end, province_state
