WITH RECURSIVE located AS (
    SELECT county_id, radians(lat) AS phi, radians(lon) AS lam
    FROM county_profile
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)
      AND NOT isnan(lat + lon)
), neighbours AS (
    SELECT a.county_id, b.county_id AS neighbour_id
    FROM located a
    JOIN located b ON b.phi BETWEEN a.phi - 16 / 6371 AND a.phi + 16 / 6371
    WHERE a.county_id <> b.county_id
      AND pow(sin((a.phi - b.phi) / 2), 2)
          + cos(a.phi) * cos(b.phi) * pow(sin((a.lam - b.lam) / 2), 2)
          <= pow(sin(15 / 6371 / 2), 2)
), onsets AS (
    SELECT county_id, min(report_date) AS onset_date FROM county_daily WHERE confirmed > 0
    GROUP BY county_id
), sources AS (
    SELECT this.county_id, this.onset_date,
           first(other.county_id ORDER BY other.onset_date DESC, other.county_id) AS source_id
    FROM onsets this
    JOIN neighbours ON neighbours.county_id = this.county_id
    JOIN onsets other ON other.county_id = neighbour_id AND other.onset_date < this.onset_date
    GROUP BY ALL
), chains (county_id, onset_date, source_id, origin_id, hops, origin_onset) AS (
    SELECT county_id, onset_date, NULL::BIGINT, county_id, 0, onset_date
    FROM onsets
    ANTI JOIN sources USING (county_id)
    UNION ALL
    SELECT sources.*, origin_id, hops + 1, origin_onset
    FROM chains
    JOIN sources ON sources.source_id = chains.county_id
)
SELECT * EXCLUDE (origin_onset), (onset_date - origin_onset)::INTEGER AS days_from_origin
FROM chains
