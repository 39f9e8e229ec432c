SELECT * FROM country_daily
