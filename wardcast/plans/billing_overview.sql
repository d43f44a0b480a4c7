-- Items, encounters, days, range, total and mean item amount per facility.
WITH i AS (SELECT DISTINCT * FROM billing_items),
a AS (
  SELECT facility_id, count(*) AS items, count(DISTINCT encounter_id) AS encounters, count(DISTINCT entry_date) AS days,
         min(entry_date) AS first_date, max(entry_date) AS last_date, sum(amount) AS total, avg(amount) AS mean_item
  FROM i GROUP BY ALL
)
SELECT facility_id, CAST(items AS BIGINT) AS items, CAST(encounters AS BIGINT) AS encounters, CAST(days AS BIGINT) AS days,
       first_date, last_date, CAST(total AS DECIMAL(28, 2)) AS total, CAST(round(mean_item, 2) AS DECIMAL(22, 2)) AS mean_item,
       encounters / days AS encounters_per_day, CAST(total AS DOUBLE) / days AS revenue_per_day
FROM a
