SELECT * REPLACE (
    coalesce(confirmed, 0) AS confirmed,
    coalesce(deaths, 0) AS deaths,
    coalesce(recovered, 0) AS recovered,
    coalesce(active, 0) AS active)
FROM country_latest
