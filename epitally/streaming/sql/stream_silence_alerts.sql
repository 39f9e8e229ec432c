SELECT county_id,
       received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY county_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT county_id, received_at FROM county_daily)
QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 72 HOURS
