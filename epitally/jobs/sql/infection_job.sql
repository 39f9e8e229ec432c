SELECT country, who_region, population, total_cases, active_cases,
       round((total_cases / nullif(population, 0) * 1000)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS confirmed_per_1000,
       round((active_cases / nullif(population, 0) * 1000)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS active_per_1000,
       row_number() OVER (ORDER BY confirmed_per_1000 DESC NULLS LAST, country) AS sort_position
FROM country_profile
