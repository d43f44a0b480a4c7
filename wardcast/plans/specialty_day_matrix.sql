-- Zero-filled day x specialty counts over each facility's last 180 days.
WITH l AS (SELECT facility_id, max(arrived_at) AS latest FROM arrivals GROUP BY ALL),
r AS (
  SELECT a.facility_id, CAST(a.arrived_at AS DATE) AS date, a.specialty
  FROM arrivals a JOIN l USING (facility_id)
  WHERE a.arrived_at >= l.latest - INTERVAL 180 DAY AND a.specialty IS NOT NULL
),
c AS (SELECT facility_id, date, specialty, count(*) AS rows FROM r GROUP BY ALL),
g AS (SELECT d.facility_id, d.date, s.specialty FROM (SELECT DISTINCT facility_id, date FROM c) d
      JOIN (SELECT DISTINCT facility_id, specialty FROM c) s USING (facility_id))
SELECT g.facility_id, g.date, g.specialty, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM g LEFT JOIN c USING (facility_id, date, specialty)
