WITH country_days AS (
    SELECT * FROM country_daily
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, report_date ORDER BY received_at DESC, report_id DESC) = 1
), daily_deaths AS (
    SELECT this.country, this.report_date, this.deaths - earlier.deaths AS new_deaths
    FROM country_days this
    JOIN country_days earlier
      ON earlier.country = this.country AND earlier.report_date = this.report_date - 1
), lags AS (
    SELECT c.country, lag_days,
           corr(new_cases, new_deaths) AS correlation,
           count(*) AS pair_count,
           100 * sum(new_deaths) / nullif(sum(new_cases), 0) AS lagged_death_pct
    FROM (SELECT *, unnest(range(29))::INTEGER AS lag_days FROM country_days) c
    JOIN daily_deaths d ON d.country = c.country AND d.report_date = c.report_date + lag_days
    WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL
    GROUP BY c.country, lag_days
    HAVING count(*) >= 30 AND min(new_cases) < max(new_cases) AND min(new_deaths) < max(new_deaths)
), best AS (
    SELECT * FROM lags QUALIFY correlation >= max(correlation) OVER (PARTITION BY country) - 1e-9
)
SELECT * FROM best QUALIFY lag_days = min(lag_days) OVER (PARTITION BY country)
