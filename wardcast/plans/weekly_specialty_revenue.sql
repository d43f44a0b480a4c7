-- One specialty's revenue per Monday-start week and encounter type since 2025-10-01.
WITH i AS (SELECT DISTINCT * FROM billing_items)
SELECT facility_id, CAST(date_trunc('week', entry_date) AS DATE) AS week, encounter_type,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM i WHERE specialty = 'Cardiologia' AND entry_date >= DATE '2025-10-01' GROUP BY ALL
