WITH county_days AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), first_edition AS (
    SELECT county_id, report_date, report_id AS earlier_id FROM county_daily
    WHERE received_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
)
SELECT report_date,
       count(earlier_id) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (report_id <> earlier_id) AS rows_replaced,
       sum(confirmed)::BIGINT AS total_confirmed,
       max(received_at) >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS rewritten
FROM county_days
LEFT JOIN first_edition USING (county_id, report_date)
GROUP BY report_date
