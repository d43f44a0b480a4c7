-- Days above mean + 3 sample std of the zero-filled series of all rows, ten largest per facility.
WITH c AS (SELECT facility_id, CAST(arrived_at AS DATE) AS date, count(*) AS n FROM arrivals GROUP BY ALL),
b AS (SELECT facility_id, min(date) AS lo, max(date) AS hi FROM c GROUP BY ALL),
s AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
d AS (SELECT s.facility_id, s.date, coalesce(c.n, 0) AS arrivals FROM s LEFT JOIN c USING (facility_id, date)),
t AS (SELECT facility_id, avg(arrivals) + 3 * stddev_samp(arrivals) AS threshold FROM d GROUP BY ALL),
r AS (
  SELECT d.facility_id, d.date, d.arrivals, t.threshold,
         row_number() OVER (PARTITION BY d.facility_id ORDER BY d.arrivals DESC, d.date) AS rank
  FROM d JOIN t USING (facility_id) WHERE d.arrivals > t.threshold
)
SELECT facility_id, CAST(rank AS INTEGER) AS rank, date, CAST(arrivals AS BIGINT) AS arrivals, threshold FROM r WHERE rank <= 10
