WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), calendar AS (
    SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day
    FROM country_days
), carried AS (
    SELECT day, report_id, new_cases,
           last_value(confirmed IGNORE NULLS) OVER series AS cases,
           last_value(deaths IGNORE NULLS) OVER series AS died,
           last_value(recovered IGNORE NULLS) OVER series AS healed
    FROM (SELECT country, min(report_date) AS first_date FROM country_days GROUP BY country) c
    JOIN calendar ON day >= first_date
    LEFT JOIN country_days d ON d.country = c.country AND d.report_date = day
    WINDOW series AS (PARTITION BY c.country ORDER BY day)
)
SELECT day AS report_date,
       coalesce(sum(cases), 0)::BIGINT AS confirmed,
       coalesce(sum(died), 0)::BIGINT AS deaths,
       coalesce(sum(healed), 0)::BIGINT AS recovered,
       confirmed - deaths - recovered AS active,
       coalesce(sum(new_cases), 0)::BIGINT AS new_cases,
       count(*) FILTER (cases > 0) AS country_count,
       count(report_id) AS reporting_count
FROM carried
GROUP BY day
