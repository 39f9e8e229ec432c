WITH RECURSIVE levels AS (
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
), hot AS (
    SELECT county_weeks.*
    FROM county_weeks
    JOIN county_profile USING (county_id)
    WHERE population > 0 AND week_cases::HUGEINT * 1000 >= population
), links AS (
    SELECT a.week_start, a.county_id, neighbour_id
    FROM hot a
    JOIN neighbours ON neighbours.county_id = a.county_id
    JOIN hot b ON b.county_id = neighbour_id AND b.week_start = a.week_start
), reached (week_start, county_id, start_id) AS (
    SELECT week_start, county_id, county_id FROM hot
    UNION
    SELECT week_start, neighbour_id, start_id
    FROM reached
    JOIN links USING (week_start, county_id)
    WHERE start_id < neighbour_id
), clustered AS (
    SELECT week_start, county_id, week_cases, min(start_id) AS cluster_id
    FROM reached
    JOIN hot USING (week_start, county_id)
    GROUP BY ALL
)
SELECT *,
       count(*) OVER area AS cluster_size,
       (sum(week_cases) OVER area)::BIGINT AS cluster_cases
FROM clustered
WINDOW area AS (PARTITION BY week_start, cluster_id)
