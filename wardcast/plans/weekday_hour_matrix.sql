-- Non-empty weekday x hour cells of arrivals per facility.
SELECT facility_id, weekday, arrival_hour AS hour, CAST(count(*) AS BIGINT) AS rows
FROM arrivals GROUP BY ALL
