SELECT report_date, new_cases,
       round((avg(new_cases) OVER last_seven)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS rolling_avg
FROM global_daily
WINDOW last_seven AS (ORDER BY report_date ROWS 6 PRECEDING)
