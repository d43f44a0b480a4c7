-- Zero-filled daily arrivals per facility before the run date, retired specialty left out.
WITH c AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n
  FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia'
  GROUP BY ALL
), b AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM c GROUP BY ALL),
s AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT s.facility_id, s.date, CAST(coalesce(c.n, 0) AS BIGINT) AS arrivals
FROM s LEFT JOIN c USING (facility_id, date)
