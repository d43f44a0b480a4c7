-- Arrivals per stored hour, busiest and quietest hour marked (ties to the lower hour).
WITH c AS (SELECT facility_id, arrival_hour AS hour, count(*) AS rows FROM arrivals GROUP BY ALL)
SELECT facility_id, hour, CAST(rows AS BIGINT) AS rows,
       row_number() OVER (PARTITION BY facility_id ORDER BY rows DESC, hour) = 1 AS is_busiest,
       row_number() OVER (PARTITION BY facility_id ORDER BY rows, hour) = 1 AS is_quietest
FROM c
