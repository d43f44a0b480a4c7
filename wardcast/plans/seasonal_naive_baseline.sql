-- Same-weekday-last-week forecast of daily arrivals scored on validation and test.
WITH dc AS (
  SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals
  WHERE arrived_at < TIMESTAMP '2026-04-15 00:00:00' AND specialty IS DISTINCT FROM 'Cardiologia' GROUP BY ALL
), db AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM dc GROUP BY ALL),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM db),
series AS (SELECT ds.facility_id, ds.date, CAST(coalesce(dc.n, 0) AS BIGINT) AS arrivals FROM ds LEFT JOIN dc USING (facility_id, date)),
f AS (SELECT *, lag(arrivals, 7) OVER (PARTITION BY facility_id ORDER BY date) AS fc FROM series),
s AS (SELECT *, CASE WHEN date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28' THEN 'validation'
                     WHEN date > DATE '2026-02-28' THEN 'test' END AS split FROM f WHERE fc IS NOT NULL)
SELECT facility_id, split, CAST(count(*) AS BIGINT) AS rows, avg(abs(arrivals - fc)) AS mae,
       avg(abs(arrivals - fc) / arrivals * 100) FILTER (WHERE arrivals <> 0) AS mape,
       CAST(count(*) FILTER (WHERE arrivals = 0) AS BIGINT) AS zero_actuals
FROM s WHERE split IS NOT NULL GROUP BY ALL
