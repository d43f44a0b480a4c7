-- Box-plot numbers of the zero-filled daily arrival series by weekday (0 = Monday).
WITH c AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n
  FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia'
  GROUP BY ALL
), b AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM c GROUP BY ALL),
s AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
d AS (SELECT s.facility_id, isodow(s.date) - 1 AS weekday, CAST(coalesce(c.n, 0) AS DOUBLE) AS v
      FROM s LEFT JOIN c USING (facility_id, date)),
q AS (SELECT facility_id, weekday, count(*) AS days, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM d GROUP BY ALL)
SELECT q.facility_id, CAST(q.weekday AS INTEGER) AS weekday, CAST(q.days AS BIGINT) AS days, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN d USING (facility_id, weekday)
GROUP BY q.facility_id, q.weekday, q.days, q1, median, q3
