-- Count, mean, sample std, exact quartiles and extremes of each facility's zero-filled series.
WITH c AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n
  FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia'
  GROUP BY ALL
), b AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM c GROUP BY ALL),
s AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
d AS (SELECT s.facility_id, CAST(coalesce(c.n, 0) AS DOUBLE) AS v FROM s LEFT JOIN c USING (facility_id, date))
SELECT facility_id, CAST(count(*) AS BIGINT) AS days, CAST(0 AS BIGINT) AS nulls, avg(v) AS mean,
       stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM d GROUP BY facility_id
