SELECT * FROM country_profile
