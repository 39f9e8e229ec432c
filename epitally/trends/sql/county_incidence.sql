WITH county_days AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), counties AS (
    SELECT this.county_id, this.report_date, p.province_state, p.population,
           this.confirmed - earlier.confirmed AS cases_7d
    FROM county_days this
    JOIN county_days earlier
      ON earlier.county_id = this.county_id AND earlier.report_date = this.report_date - 7
    JOIN county_profile p ON p.county_id = this.county_id
    WHERE p.population > 0 AND cases_7d IS NOT NULL
)
SELECT county_id, report_date, province_state, cases_7d,
       cases_7d / population * 100000 AS incidence,
       sum(cases_7d) OVER state_day / sum(population) OVER state_day * 100000 AS state_incidence
FROM counties
WINDOW state_day AS (PARTITION BY province_state, report_date)
