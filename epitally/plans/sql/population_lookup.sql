SELECT country, population FROM country_profile WHERE country IS NOT NULL
