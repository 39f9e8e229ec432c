WITH newest AS (
    SELECT * FROM county_daily
    WHERE confirmed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY county_id ORDER BY report_date DESC, received_at DESC, report_id DESC) = 1
), areas AS (
    SELECT 'county' AS geo_level, province_state, county_id, 1 AS county_count, confirmed, deaths,
           sum(confirmed) OVER (PARTITION BY province_state) AS parent
    FROM newest
    UNION ALL
    SELECT 'state', province_state, NULL, count(*), sum(confirmed)::BIGINT, sum(deaths)::BIGINT,
           sum(sum(confirmed)) OVER ()
    FROM newest
    GROUP BY province_state
    UNION ALL
    SELECT 'nation', NULL, NULL, count(*), sum(confirmed)::BIGINT, sum(deaths)::BIGINT, NULL
    FROM newest
)
SELECT * EXCLUDE (parent),
       deaths / nullif(confirmed, 0) * 100 AS death_pct,
       confirmed / nullif(parent, 0) AS parent_share
FROM areas
