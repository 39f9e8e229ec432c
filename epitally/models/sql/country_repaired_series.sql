WITH days AS (
    SELECT country, report_date, last(confirmed ORDER BY received_at, report_id) AS total
    FROM country_daily WHERE country IS NOT NULL GROUP BY ALL HAVING total >= 0
), counted AS (
    SELECT * FROM days
    QUALIFY total > 0 OR max(total) OVER (PARTITION BY country ORDER BY report_date) = 0
), steady AS (
    SELECT country, report_date, total,
           coalesce(quantile_disc(total, 0.5) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)
               AS earlier,
           quantile_disc(total, 0.5) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS later
    FROM counted WINDOW w AS (PARTITION BY country ORDER BY report_date)
    QUALIFY later IS NULL OR earlier > later OR total BETWEEN earlier AND later
), flanked AS (
    SELECT country, report_date, total,
           coalesce(lag(total) OVER w, 0) AS earlier, lead(total) OVER w AS later
    FROM steady WINDOW w AS (PARTITION BY country ORDER BY report_date)
), sound AS (
    SELECT country, report_date, total, lag(total) OVER w AS previous,
           report_date - lag(report_date) OVER w AS gap, lead(total) OVER w IS NULL AS newest
    FROM flanked
    WHERE later IS NULL OR earlier > later OR total BETWEEN earlier AND later
    WINDOW w AS (PARTITION BY country ORDER BY report_date)
), moves AS (
    SELECT *, coalesce(report_date - lag(report_date) OVER w, 1) AS span,
           coalesce(product(if(total < previous, total / previous, 1))
               OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS upheld
    FROM sound WHERE total IS DISTINCT FROM previous OR newest
    WINDOW w AS (PARTITION BY country ORDER BY report_date)
), spread_out AS (
    SELECT *, unnest(range(span)) AS ago,
           coalesce(newest AND previous > 0 AND total / 5 > previous, false) AS leaps,
           if(leaps, 1, least(span, greatest(gap, 14))) AS spread,
           if(total < previous, 0, total - previous) * upheld AS step
    FROM moves
)
SELECT country, report_date - ago::INTEGER AS report_date,
       total * upheld - coalesce(step, 0) * least(ago, spread) / spread AS confirmed,
       if(ago < spread, step / spread, 0) AS new_cases, leaps AND ago = 0 AS doubtful
FROM spread_out
