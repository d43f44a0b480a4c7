-- Days in range, days with and without arrivals, and the first twenty missing days.
WITH c AS (SELECT DISTINCT facility_id, CAST(arrived_at AS DATE) AS date FROM arrivals),
b AS (SELECT facility_id, min(date) AS lo, max(date) AS hi, count(*) AS days_with_rows FROM c GROUP BY ALL),
s AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
g AS (SELECT s.facility_id, s.date FROM s ANTI JOIN c USING (facility_id, date)),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY date) AS rn FROM g)
SELECT b.facility_id, CAST(datediff('day', lo, hi) + 1 AS BIGINT) AS days_in_range,
       CAST(days_with_rows AS BIGINT) AS days_with_rows,
       CAST(datediff('day', lo, hi) + 1 - days_with_rows AS BIGINT) AS days_without,
       coalesce((SELECT list(r.date ORDER BY r.date) FROM r WHERE r.facility_id = b.facility_id AND rn <= 20), []::DATE[]) AS first_gaps
FROM b
