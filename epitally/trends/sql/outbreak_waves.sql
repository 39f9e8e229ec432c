WITH levels AS (
    SELECT county_id, date_trunc('week', report_date)::DATE AS week_start, max(confirmed) AS total
    FROM county_daily
    WHERE confirmed IS NOT NULL
    GROUP BY ALL
), county_weeks AS (
    SELECT this.county_id, this.week_start, greatest(this.total - earlier.total, 0) AS week_cases
    FROM levels this
    JOIN levels earlier
      ON earlier.county_id = this.county_id AND earlier.week_start = this.week_start - 7
), high AS (
    SELECT county_id, week_start, week_cases,
           week_start - 7 * (row_number() OVER (PARTITION BY county_id ORDER BY week_start))::INTEGER
               AS run
    FROM county_weeks
    JOIN county_profile USING (county_id)
    WHERE population > 0 AND week_cases::HUGEINT * 1000 >= population
)
SELECT county_id,
       (row_number() OVER (PARTITION BY county_id ORDER BY run))::INTEGER AS wave_no,
       min(week_start) AS first_week,
       max(week_start) AS last_week,
       count(*)::INTEGER AS week_count,
       sum(week_cases)::BIGINT AS wave_cases,
       first(week_start ORDER BY week_cases DESC, week_start) AS peak_week,
       max(week_cases) AS peak_cases
FROM high
GROUP BY county_id, run
