SELECT * FROM country_daily
WHERE country IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
