WITH county_days AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY received_at DESC, report_id DESC) = 1
), corrections AS (
    SELECT * FROM county_revisions
    WHERE lower(change_kind) IN ('set', 'withdraw')
    QUALIFY row_number() OVER (
        PARTITION BY county_id, report_date ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT county_id, report_date,
       coalesce(corrections.confirmed, county_days.confirmed) AS confirmed,
       coalesce(corrections.deaths, county_days.deaths) AS deaths,
       CASE
           WHEN revision_id IS NULL THEN 'kept'
           WHEN report_id IS NULL THEN 'inserted'
           ELSE 'updated'
       END AS outcome,
       revision_id
FROM county_days
FULL JOIN corrections USING (county_id, report_date)
WHERE lower(change_kind) IS DISTINCT FROM 'withdraw'
