WITH deliveries AS (
    SELECT country, report_date, count(*) AS n, count(DISTINCT report_id) AS ids
    FROM country_daily
    GROUP BY ALL
), volume AS (
    SELECT country,
           sum(n)::BIGINT AS row_count,
           sum(n - ids)::BIGINT AS repeated_rows,
           count(*) FILTER (ids > 1) AS restated_days,
           max(report_date) - min(report_date) + 1 - count(*) AS missing_days
    FROM deliveries
    GROUP BY country
), days AS (
    SELECT * FROM country_daily
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), compared AS (
    SELECT *, lag(confirmed IGNORE NULLS) OVER (PARTITION BY country ORDER BY report_date)
               AS earlier
    FROM days
), flaws AS (
    SELECT country,
           count(*) FILTER (confirmed IS NULL OR deaths IS NULL OR recovered IS NULL)
               AS incomplete_days,
           count(*) FILTER (confirmed < earlier) AS falling_days,
           count(*) FILTER (coalesce(deaths, 0)::HUGEINT + coalesce(recovered, 0) > confirmed)
               AS impossible_days
    FROM compared
    GROUP BY country
)
SELECT volume.*, incomplete_days, falling_days, impossible_days
FROM volume
JOIN flaws ON volume.country IS NOT DISTINCT FROM flaws.country
