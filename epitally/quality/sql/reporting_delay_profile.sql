WITH delays AS (
    SELECT province_state,
           floor((epoch_us(received_at) - epoch_us((report_date + 1)::TIMESTAMP)) / 60e6)::BIGINT
               AS delay
    FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at, report_id) = 1
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY province_state ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY province_state) AS n
    FROM delays
)
SELECT province_state,
       count(*) AS report_count,
       min(delay) FILTER (100 * place >= 50 * n) AS p50_minutes,
       min(delay) FILTER (100 * place >= 90 * n) AS p90_minutes,
       min(delay) FILTER (100 * place >= 99 * n) AS p99_minutes,
       max(delay) AS max_minutes,
       count(*) FILTER (delay >= 1440) AS late_count
FROM placed
GROUP BY province_state
