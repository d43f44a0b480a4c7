-- Arrivals per stored weekday (1 = Sunday) with English names.
SELECT facility_id, weekday,
       (['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'])[weekday] AS weekday_name,
       CAST(count(*) AS BIGINT) AS rows
FROM arrivals GROUP BY facility_id, weekday
