WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), pairs AS (
    SELECT this.country, this.report_date, age, earlier.new_cases
    FROM (SELECT *, unnest(range(14))::INTEGER AS age FROM country_days) this
    JOIN country_days earlier
      ON earlier.country = this.country AND earlier.report_date = this.report_date - age
)
SELECT country, report_date,
       (count(new_cases) FILTER (age < 7))::INTEGER AS days_reported,
       avg(new_cases) FILTER (age < 7) AS avg_7d,
       avg(new_cases) FILTER (age >= 7) AS previous_avg_7d,
       CASE WHEN previous_avg_7d > 0 THEN avg_7d / previous_avg_7d END AS growth_factor
FROM pairs
GROUP BY country, report_date
