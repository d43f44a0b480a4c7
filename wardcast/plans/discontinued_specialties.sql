-- Specialties busy in the first thirty observed days of the recent window and idle in the last thirty.
WITH l AS (SELECT facility_id, max(arrived_at) AS latest FROM arrivals GROUP BY ALL),
r AS (SELECT a.facility_id, CAST(a.arrived_at AS DATE) AS date, a.specialty FROM arrivals a JOIN l USING (facility_id)
      WHERE a.arrived_at >= l.latest - INTERVAL 180 DAY AND a.specialty IS NOT NULL),
c AS (SELECT facility_id, date, specialty, count(*) AS rows FROM r GROUP BY ALL),
d AS (SELECT DISTINCT facility_id, date FROM c),
dr AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY date) <= 30 AS first30,
              row_number() OVER (PARTITION BY facility_id ORDER BY date DESC) <= 30 AS last30 FROM d),
s AS (SELECT c.facility_id, c.specialty, sum(rows) FILTER (WHERE first30) AS opening_rows, coalesce(sum(rows) FILTER (WHERE last30), 0) AS closing,
             max(c.date) AS last_active FROM c JOIN dr USING (facility_id, date) GROUP BY ALL)
SELECT facility_id, specialty, CAST(opening_rows AS BIGINT) AS opening_rows, last_active FROM s WHERE opening_rows > 50 AND closing = 0
