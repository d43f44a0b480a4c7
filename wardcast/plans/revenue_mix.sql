-- Share of each positive revenue group in a facility's total with ranks and top-5 concentration.
WITH i AS (SELECT DISTINCT * FROM billing_items),
g AS (SELECT facility_id, revenue_group, sum(amount) AS group_total FROM i
      WHERE revenue_group IS NOT NULL AND amount IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0),
s AS (
  SELECT facility_id, revenue_group, CAST(group_total AS DECIMAL(28, 2)) AS group_total,
         CAST(group_total AS DOUBLE) / sum(CAST(group_total AS DOUBLE)) OVER (PARTITION BY facility_id) * 100 AS share_pct,
         CAST(row_number() OVER (PARTITION BY facility_id ORDER BY group_total DESC, revenue_group) AS INTEGER) AS rank
  FROM g
)
SELECT *, sum(CASE WHEN rank <= 5 THEN share_pct ELSE 0 END) OVER (PARTITION BY facility_id) AS top5_pct FROM s
