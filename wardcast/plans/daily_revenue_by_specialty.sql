-- Daily revenue and encounters per facility and non-null specialty.
WITH i AS (SELECT DISTINCT * FROM billing_items)
SELECT facility_id, entry_date AS date, specialty, CAST(sum(amount) AS DECIMAL(28, 2)) AS total,
       CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters
FROM i WHERE specialty IS NOT NULL GROUP BY ALL
