-- Rows, first and last arrival, whole days elapsed and rows per elapsed day per facility.
WITH a AS (
  SELECT facility_id, count(*) AS rows, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
  FROM arrivals GROUP BY ALL
)
SELECT facility_id, CAST(rows AS BIGINT) AS rows, first_arrival, last_arrival,
       CAST(floor(epoch(last_arrival - first_arrival) / 86400) AS BIGINT) AS days_elapsed,
       CASE WHEN floor(epoch(last_arrival - first_arrival) / 86400) = 0 THEN NULL
            ELSE rows / floor(epoch(last_arrival - first_arrival) / 86400) END AS rows_per_day
FROM a
