WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), counted AS (
    SELECT country, report_date, confirmed FROM country_days WHERE confirmed > 0
)
SELECT this.country, this.report_date, this.confirmed,
       max(earlier.report_date) AS half_date,
       (this.report_date - half_date)::INTEGER AS doubling_days
FROM counted this
LEFT JOIN counted earlier
  ON earlier.country = this.country
 AND earlier.report_date < this.report_date
 AND 2 * earlier.confirmed::HUGEINT <= this.confirmed
GROUP BY this.country, this.report_date, this.confirmed
