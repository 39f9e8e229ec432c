SELECT revision_id, report_id, v.county_id, v.report_date,
       v.confirmed - r.confirmed AS confirmed_change,
       v.deaths - r.deaths AS deaths_change
FROM (SELECT DISTINCT * FROM county_revisions) v
LEFT JOIN (SELECT DISTINCT * FROM county_daily) r
  ON r.county_id = v.county_id
 AND r.report_date = v.report_date
 AND received_at BETWEEN issued_at - INTERVAL 336 HOURS AND issued_at
