-- The ten specialties with the largest total revenue per facility.
WITH i AS (SELECT DISTINCT * FROM billing_items),
t AS (SELECT facility_id, specialty, sum(amount) AS total FROM i WHERE specialty IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY total DESC NULLS LAST, specialty) AS rank FROM t)
SELECT facility_id, CAST(rank AS INTEGER) AS rank, specialty, CAST(total AS DECIMAL(28, 2)) AS total FROM r WHERE rank <= 10
