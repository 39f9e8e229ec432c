WITH newest AS (
    SELECT * FROM country_daily
    WHERE confirmed > 0
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY report_date DESC, received_at DESC, report_id DESC) = 1
), rates AS (
    SELECT country, continent, report_date,
           round((deaths / confirmed * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS death_pct,
           round((recovered / confirmed * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
               AS recovery_pct,
           round((confirmed / nullif(population, 0) * 1000)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
               AS confirmed_per_1000
    FROM newest
    JOIN country_profile USING (country)
)
SELECT *,
       if(death_pct IS NULL, NULL, rank() OVER by_deaths) AS death_rank,
       if(recovery_pct IS NULL, NULL, rank() OVER by_recoveries) AS recovery_rank,
       if(confirmed_per_1000 IS NULL, NULL, rank() OVER by_infections) AS infection_rank
FROM rates
WINDOW by_deaths AS (PARTITION BY continent ORDER BY death_pct DESC NULLS LAST),
       by_recoveries AS (PARTITION BY continent ORDER BY recovery_pct DESC NULLS LAST),
       by_infections AS (PARTITION BY continent ORDER BY confirmed_per_1000 DESC NULLS LAST)
