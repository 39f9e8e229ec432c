WITH county_days AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), placed AS (
    SELECT province_state, report_date, confirmed,
           row_number() OVER largest_first AS place,
           sum(confirmed) OVER largest_first - confirmed AS ahead,
           sum(confirmed) OVER (PARTITION BY province_state, report_date) AS total
    FROM county_days
    WHERE confirmed >= 0
    WINDOW largest_first AS (
        PARTITION BY province_state, report_date ORDER BY confirmed DESC, county_id)
)
SELECT province_state, report_date,
       count(*) AS county_count,
       total::BIGINT AS total_confirmed,
       max(confirmed) / total AS top_county_share,
       count(*) FILTER (2 * ahead < total) AS counties_for_half,
       sum(ahead - (place - 1) * confirmed::HUGEINT) / (count(*) * total) AS gini
FROM placed
WHERE total > 0
GROUP BY province_state, report_date, total
