SELECT * FROM country_latest
