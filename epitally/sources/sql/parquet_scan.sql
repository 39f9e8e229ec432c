SELECT * FROM county_daily
