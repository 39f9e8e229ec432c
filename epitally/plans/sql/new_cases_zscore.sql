WITH scored AS (
    SELECT report_date, new_cases,
           avg(new_cases) OVER () AS global_avg_new_cases,
           (new_cases - avg(new_cases) OVER ()) / nullif(stddev_samp(new_cases) OVER (), 0) AS z
    FROM global_daily
)
SELECT * EXCLUDE (z),
       round((z)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS z_score,
       coalesce(z_score > 2, false) AS is_spike
FROM scored
