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
    SELECT county_weeks.*, population
    FROM county_weeks
    JOIN county_profile USING (county_id)
    WHERE population > 0
), areas AS (
    SELECT * FROM neighbours UNION ALL SELECT county_id, county_id FROM county_profile
)
SELECT this.county_id, this.week_start, this.week_cases,
       count(*) AS area_counties,
       sum(other.week_cases)::BIGINT AS area_cases,
       sum(other.population)::BIGINT AS area_population,
       area_cases / area_population * 100000 AS area_incidence
FROM weeks this
JOIN areas ON areas.county_id = this.county_id
JOIN weeks other ON other.county_id = areas.neighbour_id AND other.week_start = this.week_start
GROUP BY this.county_id, this.week_start, this.week_cases
