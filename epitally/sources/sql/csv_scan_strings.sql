SELECT COLUMNS(*)::VARCHAR FROM country_profile
