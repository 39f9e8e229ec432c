WITH rates AS (
    SELECT country, sum(deaths) / nullif(sum(confirmed), 0) * 100 AS rate
    FROM country_latest
    GROUP BY country
)
SELECT country, round_even((rate)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS death_pct FROM rates
