SELECT * FROM country_daily JOIN country_profile USING (country)
