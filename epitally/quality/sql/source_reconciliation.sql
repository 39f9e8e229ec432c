WITH names AS (
    SELECT country FROM country_daily WHERE country IS NOT NULL
    UNION SELECT country FROM country_latest
    UNION SELECT country FROM country_profile
), panel AS (
    SELECT country, count(*) AS n,
           last(confirmed ORDER BY report_date, received_at, report_id)
               FILTER (confirmed IS NOT NULL) AS panel_confirmed
    FROM country_daily
    GROUP BY country
), joined AS (
    SELECT names.country,
           coalesce(n, 0) AS panel_rows,
           s.country IS NOT NULL AS in_snapshot,
           p.country IS NOT NULL AS in_profile,
           panel_confirmed, s.confirmed AS snapshot_confirmed, p.total_cases AS profile_confirmed,
           [panel_confirmed, s.confirmed, p.total_cases] AS totals
    FROM names
    LEFT JOIN panel ON panel.country = names.country
    LEFT JOIN country_latest s ON s.country = names.country
    LEFT JOIN country_profile p ON p.country = names.country
)
SELECT * EXCLUDE (totals),
       CASE WHEN list_count(totals) >= 2 THEN list_max(totals) - list_min(totals) END AS spread
FROM joined
