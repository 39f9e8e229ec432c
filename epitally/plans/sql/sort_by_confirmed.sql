SELECT *, row_number() OVER (ORDER BY confirmed NULLS FIRST, country) AS sort_position
FROM country_latest
