-- Daily revenue of the five largest specialties with a 14-row trailing mean over billed days.
WITH i AS (SELECT DISTINCT * FROM billing_items),
d AS (SELECT facility_id, entry_date AS date, specialty, sum(amount) AS total FROM i WHERE specialty IS NOT NULL GROUP BY ALL),
t AS (SELECT facility_id, specialty, sum(total) AS total FROM d GROUP BY ALL),
r AS (SELECT facility_id, specialty, row_number() OVER (PARTITION BY facility_id ORDER BY total DESC NULLS LAST, specialty) AS rank FROM t),
x AS (
  SELECT d.facility_id, d.specialty, d.date, r.rank, d.total,
         count(*) OVER w AS n, avg(CAST(d.total AS DOUBLE)) OVER w AS m
  FROM d JOIN r USING (facility_id, specialty)
  WHERE r.rank <= 5
  WINDOW w AS (PARTITION BY d.facility_id, d.specialty ORDER BY d.date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT facility_id, specialty, date, CAST(rank AS INTEGER) AS rank, CAST(total AS DECIMAL(28, 2)) AS total,
       CASE WHEN n = 14 THEN m END AS moving_avg_14
FROM x
