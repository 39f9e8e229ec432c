SELECT country, sum(deaths)::BIGINT AS total_deaths FROM country_latest GROUP BY country
