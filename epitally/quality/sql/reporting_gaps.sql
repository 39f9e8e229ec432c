WITH days AS (
    SELECT DISTINCT county_id, report_date, max(report_date) OVER () AS last_date FROM county_daily
), gaps AS (
    SELECT county_id, last_date, report_date + 1 AS gap_start,
           coalesce(lead(report_date) OVER series - 1, last_date) AS gap_end
    FROM days
    WINDOW series AS (PARTITION BY county_id ORDER BY report_date)
)
SELECT county_id, gap_start, gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days,
       gap_end = last_date AS ongoing
FROM gaps
WHERE gap_start <= gap_end
