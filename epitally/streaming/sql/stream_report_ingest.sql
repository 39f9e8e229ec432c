WITH reports AS (
    SELECT DISTINCT report_id, report_date, confirmed,
           epoch_us(received_at) >= epoch_us((report_date + 8)::TIMESTAMP) AS late
    FROM county_daily
)
SELECT report_date,
       count(*) FILTER (NOT late) AS stored_count,
       count(*) FILTER (late) AS late_count,
       (sum(confirmed) FILTER (NOT late))::BIGINT AS stored_confirmed
FROM reports
GROUP BY report_date
