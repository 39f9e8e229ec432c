SELECT country, sum(confirmed)::BIGINT AS total_confirmed FROM country_latest GROUP BY country
