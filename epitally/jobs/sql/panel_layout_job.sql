SELECT country_daily.*, population FROM country_daily JOIN country_profile USING (country)
