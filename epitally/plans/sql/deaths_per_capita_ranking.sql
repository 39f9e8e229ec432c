SELECT country, population, total_deaths,
       round((total_deaths / nullif(population, 0) * 100)::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE
           AS deaths_per_capita,
       row_number() OVER (ORDER BY deaths_per_capita DESC NULLS LAST, country) AS sort_position
FROM country_profile
