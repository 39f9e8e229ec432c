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
), numbered AS (
    SELECT province_state, week_start, county_id, week_cases,
           row_number() OVER (state_week ORDER BY week_cases DESC, county_id) AS sort_position,
           week_cases / sum(week_cases) OVER state_week AS state_share
    FROM county_weeks
    JOIN county_profile USING (county_id)
    WHERE week_cases > 0
    WINDOW state_week AS (PARTITION BY province_state, week_start)
)
SELECT this.* EXCLUDE (state_share), earlier.sort_position AS previous_position, this.state_share
FROM numbered this
LEFT JOIN numbered earlier
  ON earlier.county_id = this.county_id AND earlier.week_start = this.week_start - 7
WHERE this.sort_position <= 10
