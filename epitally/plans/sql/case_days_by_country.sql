SELECT country,
       sum(confirmed)::BIGINT AS total_confirmed,
       count(*) AS record_count,
       row_number() OVER (ORDER BY count(*) DESC, country NULLS FIRST) AS sort_position
FROM country_daily
GROUP BY country
