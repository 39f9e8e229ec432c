WITH corrections AS (
    SELECT *, translate(change_kind, 'ADEHIRSTW', 'adehirstw') AS kind
    FROM county_revisions WHERE kind IN ('set', 'withdraw')
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY issued_at DESC, revision_id DESC) = 1
), reports AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), days AS (
    SELECT p.province_state, report_date, kind, r.report_id IS NOT NULL AS reported,
           if(kind = 'set', coalesce(c.confirmed - r.confirmed, 0), 0) AS change,
           timezone('UTC', issued_at)::DATE - report_date AS waited
    FROM corrections c
    LEFT JOIN reports r USING (county_id, report_date)
    LEFT JOIN county_profile p USING (county_id)
)
SELECT province_state, date_trunc('month', report_date)::DATE AS month_start,
       count(*) FILTER (kind = 'set' AND reported) AS updated_days,
       count(*) FILTER (kind = 'set' AND NOT reported) AS inserted_days,
       count(*) FILTER (kind = 'withdraw' AND reported) AS withdrawn_days,
       sum(change)::BIGINT AS net_change, sum(abs(change))::BIGINT AS gross_change,
       avg(waited) AS mean_days_to_correct
FROM days GROUP BY ALL
