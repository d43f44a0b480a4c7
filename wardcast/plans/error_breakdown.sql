-- Forecast error of scored rows by weekday and by day type per model.
WITH led AS (SELECT * FROM forecast_ledger WHERE actual IS NOT NULL),
yrs AS (SELECT CAST(range AS INTEGER) AS y FROM range(2022, 2028)),
ez AS (
  SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM yrs
), ez2 AS (
  SELECT y, a, c, b // 4 AS d, b % 4 AS e, (b - (b + 8) // 25 + 1) // 3 AS g, b FROM ez
), ez3 AS (
  SELECT y, a, (19 * a + b - d - g + 15) % 30 AS h, e, c // 4 AS ii, c % 4 AS k FROM ez2
), ez4 AS (
  SELECT y, a, h, (32 + 2 * e + 2 * ii - h - k) % 7 AS l FROM ez3
), easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) // 31 AS INTEGER),
                     CAST((h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114) % 31 + 1 AS INTEGER)) AS es FROM ez4
),
hol AS (
  SELECT DISTINCT CASE WHEN r.kind = 'fixed' THEN make_date(yrs.y, r.month, r.day)
                       ELSE CAST(easter.es + r.easter_offset * INTERVAL 1 DAY AS DATE) END AS holiday_date,
         r.holiday_name, yrs.y AS year, r.scope
  FROM holiday_rules r CROSS JOIN yrs JOIN easter USING (y)
  WHERE NOT r.optional AND (r.first_year IS NULL OR yrs.y >= r.first_year) AND (r.last_year IS NULL OR yrs.y <= r.last_year)
    AND (r.kind <> 'fixed' OR (r.month IS NOT NULL AND r.day IS NOT NULL))
),
hd AS (SELECT DISTINCT holiday_date FROM hol),
x AS (SELECT model_id, target_date, abs(CAST(actual - forecast AS DOUBLE)) AS e FROM led),
b AS (
  SELECT model_id, 'weekday' AS dimension, CAST(isodow(target_date) - 1 AS VARCHAR) AS bucket, e FROM x
  UNION ALL SELECT model_id, 'day_type', CASE WHEN target_date IN (SELECT holiday_date FROM hd) THEN 'holiday'
                                             WHEN isodow(target_date) >= 6 THEN 'weekend' ELSE 'workday' END, e FROM x
)
SELECT model_id, dimension, bucket, CAST(count(*) AS BIGINT) AS rows, avg(e) AS mean_abs_error, max(e) AS max_abs_error
FROM b GROUP BY ALL
