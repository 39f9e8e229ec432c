SELECT country, confirmed, deaths,
       round((deaths / nullif(confirmed, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS death_pct,
       row_number() OVER (ORDER BY death_pct DESC NULLS LAST, country) AS sort_position
FROM country_latest
