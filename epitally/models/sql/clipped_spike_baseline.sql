WITH RECURSIVE country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), passes (country, rounds, day_count, kept) AS (
    SELECT country, 0, count(*), list(new_cases)
    FROM country_days
    WHERE new_cases IS NOT NULL
    GROUP BY country
    UNION ALL
    SELECT country, rounds + 1, day_count, ordinary
    FROM (
        SELECT *,
               [v FOR v IN kept
                IF round(((v - mean) / deviation)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE <= 2]
                    AS ordinary
        FROM (
            SELECT *, list_avg(kept) AS mean, nullif(list_stddev_samp(kept), 0) AS deviation
            FROM passes
            WHERE list_min(kept) < list_max(kept)))
    WHERE len(ordinary) < len(kept)
)
SELECT country, rounds,
       day_count - len(kept) AS spike_count,
       len(kept) AS baseline_count,
       list_avg(kept) AS baseline_mean,
       list_max(kept) AS baseline_max
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY country)
