SELECT country, confirmed,
       row_number() OVER (ORDER BY confirmed DESC NULLS LAST, country) AS sort_position
FROM country_latest
QUALIFY sort_position <= 10
