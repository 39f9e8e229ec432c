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
), located AS (
    SELECT county_id, radians(lat) AS phi, radians(lon) AS lam
    FROM county_profile
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
      AND NOT isnan(lat + lon)
), neighbours AS (
    SELECT a.county_id, b.county_id AS neighbour_id
    FROM located a
    JOIN located b ON b.phi BETWEEN a.phi - 16 / 6371 AND a.phi + 16 / 6371
    WHERE a.county_id <> b.county_id
      AND pow(sin((a.phi - b.phi) / 2), 2)
          + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
          <= pow(sin(15 / 6371 / 2), 2)
), weeks AS (
    SELECT county_id, week_start, ln(1 + week_cases / population * 100000) AS level,
           level - avg(level) OVER (PARTITION BY week_start) AS deviation
    FROM county_weeks
    JOIN county_profile USING (county_id)
    JOIN located USING (county_id)
    WHERE population > 0
), pairs AS (
    SELECT a.week_start, count(*) AS pair_count, avg(a.deviation * b.deviation) AS covariance
    FROM weeks a
    JOIN neighbours USING (county_id)
    JOIN weeks b ON b.county_id = neighbour_id AND b.week_start = a.week_start
    WHERE a.county_id < b.county_id
    GROUP BY ALL
)
SELECT week_start, count(*) AS county_count, coalesce(any_value(pair_count), 0) AS pair_count,
       if(min(level) < max(level), any_value(covariance) / var_pop(level), NULL) AS morans_i
FROM weeks LEFT JOIN pairs USING (week_start)
GROUP BY week_start
