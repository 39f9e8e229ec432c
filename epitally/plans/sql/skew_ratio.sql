WITH summaries AS (
    SELECT 'province_state' AS key_name,
           count(*) AS group_count, max(n) AS max_records, sum(n) / count(*) AS avg_records
    FROM (SELECT count(*) AS n FROM county_daily GROUP BY province_state)
    UNION ALL
    SELECT 'country', count(*), max(n), sum(n) / count(*)
    FROM (SELECT count(*) AS n FROM country_daily GROUP BY country)
)
SELECT *,
       round_even((max_records / avg_records)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS skew_ratio
FROM summaries
