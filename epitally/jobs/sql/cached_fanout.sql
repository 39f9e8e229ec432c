SELECT 'country_record_counts' AS dataset, count(*) AS row_count
FROM (SELECT DISTINCT country FROM country_daily)
UNION ALL
SELECT 'population_join', count(*) FROM country_daily JOIN country_profile USING (country)
UNION ALL
SELECT 'severe_days', count(*) FROM country_daily WHERE confirmed > 1000 AND deaths > 100
