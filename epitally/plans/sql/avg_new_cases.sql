SELECT avg(new_cases) AS global_avg_new_cases FROM global_daily
