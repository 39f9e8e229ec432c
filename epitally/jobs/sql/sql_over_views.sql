SELECT country, confirmed, deaths,
       round((deaths / nullif(confirmed, 0) * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
           AS death_pct
FROM country_latest
