WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), weeks AS (
    SELECT country, continent, who_region, population,
           date_trunc('week', report_date)::DATE AS week_start, sum(new_cases) AS cases
    FROM country_days
    JOIN country_profile USING (country)
    WHERE new_cases IS NOT NULL AND population > 0
    GROUP BY ALL
)
SELECT week_start,
       ['both', 'continent', 'who_region', 'world'][grouping(continent, who_region) + 1]
           AS geo_level,
       continent, who_region,
       count(*) AS country_count,
       sum(population)::BIGINT AS population,
       sum(cases)::BIGINT AS new_cases,
       sum(cases) / sum(population) * 100000 AS cases_per_100k
FROM weeks
GROUP BY week_start, CUBE (continent, who_region)
