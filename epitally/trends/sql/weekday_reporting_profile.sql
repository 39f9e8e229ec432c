WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), counted AS (
    SELECT country, new_cases, isodow(report_date) AS weekday FROM country_days WHERE new_cases >= 0
)
SELECT country, count(*) AS day_count, avg(new_cases) AS mean_new_cases,
       avg(new_cases) FILTER (weekday = 1) / nullif(mean_new_cases, 0) AS mon_factor,
       avg(new_cases) FILTER (weekday = 2) / nullif(mean_new_cases, 0) AS tue_factor,
       avg(new_cases) FILTER (weekday = 3) / nullif(mean_new_cases, 0) AS wed_factor,
       avg(new_cases) FILTER (weekday = 4) / nullif(mean_new_cases, 0) AS thu_factor,
       avg(new_cases) FILTER (weekday = 5) / nullif(mean_new_cases, 0) AS fri_factor,
       avg(new_cases) FILTER (weekday = 6) / nullif(mean_new_cases, 0) AS sat_factor,
       avg(new_cases) FILTER (weekday = 7) / nullif(mean_new_cases, 0) AS sun_factor
FROM counted
GROUP BY country
