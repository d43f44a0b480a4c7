-- Holiday and weekend mean revenue against ordinary weekdays, in percent, per facility.
WITH i AS (SELECT DISTINCT * FROM billing_items),
b AS (SELECT facility_id, min(entry_date) AS lo, max(entry_date) AS hi FROM billing_items GROUP BY ALL),
dd AS (
  SELECT facility_id, entry_date AS date, coalesce(sum(amount), 0) AS total, count(DISTINCT encounter_id) AS encounters,
         count(*) AS items,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'materiais'), 0) AS amount_materiais,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'medicamentos'), 0) AS amount_medicamentos,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'procedimentos'), 0) AS amount_procedimentos,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'diarias'), 0) AS amount_diarias,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'taxas'), 0) AS amount_taxas,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'honorarios'), 0) AS amount_honorarios,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'laboratorio'), 0) AS amount_laboratorio,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'radiologia'), 0) AS amount_radiologia,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'sadt'), 0) AS amount_sadt,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'opme'), 0) AS amount_opme,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'gases'), 0) AS amount_gases,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'dietas'), 0) AS amount_dietas,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'pacotes'), 0) AS amount_pacotes,
         coalesce(sum(amount) FILTER (WHERE revenue_group = 'extras'), 0) AS amount_extras
  FROM i GROUP BY ALL
),
ds AS (SELECT facility_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
daily AS (
  SELECT ds.facility_id, ds.date, CAST(coalesce(dd.total, 0) AS DECIMAL(28, 2)) AS total,
       CAST(coalesce(dd.encounters, 0) AS BIGINT) AS encounters, CAST(coalesce(dd.items, 0) AS BIGINT) AS items,
       CASE WHEN coalesce(dd.encounters, 0) = 0 THEN NULL ELSE CAST(dd.total AS DOUBLE) / dd.encounters END AS ticket,
       CAST(coalesce(dd.amount_materiais, 0) AS DECIMAL(28, 2)) AS amount_materiais,
       CAST(coalesce(dd.amount_medicamentos, 0) AS DECIMAL(28, 2)) AS amount_medicamentos,
       CAST(coalesce(dd.amount_procedimentos, 0) AS DECIMAL(28, 2)) AS amount_procedimentos,
       CAST(coalesce(dd.amount_diarias, 0) AS DECIMAL(28, 2)) AS amount_diarias,
       CAST(coalesce(dd.amount_taxas, 0) AS DECIMAL(28, 2)) AS amount_taxas,
       CAST(coalesce(dd.amount_honorarios, 0) AS DECIMAL(28, 2)) AS amount_honorarios,
       CAST(coalesce(dd.amount_laboratorio, 0) AS DECIMAL(28, 2)) AS amount_laboratorio,
       CAST(coalesce(dd.amount_radiologia, 0) AS DECIMAL(28, 2)) AS amount_radiologia,
       CAST(coalesce(dd.amount_sadt, 0) AS DECIMAL(28, 2)) AS amount_sadt,
       CAST(coalesce(dd.amount_opme, 0) AS DECIMAL(28, 2)) AS amount_opme,
       CAST(coalesce(dd.amount_gases, 0) AS DECIMAL(28, 2)) AS amount_gases,
       CAST(coalesce(dd.amount_dietas, 0) AS DECIMAL(28, 2)) AS amount_dietas,
       CAST(coalesce(dd.amount_pacotes, 0) AS DECIMAL(28, 2)) AS amount_pacotes,
       CAST(coalesce(dd.amount_extras, 0) AS DECIMAL(28, 2)) AS amount_extras
  FROM ds LEFT JOIN dd USING (facility_id, date)
),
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
h AS (SELECT DISTINCT holiday_date FROM hol),
x AS (SELECT daily.*, h.holiday_date IS NOT NULL AS is_hol, isodow(date) >= 6 AS is_we FROM daily LEFT JOIN h ON h.holiday_date = daily.date),
a AS (
  SELECT facility_id, coalesce(avg(CAST(total AS DOUBLE)) FILTER (WHERE is_hol), 0.0) AS holiday_mean,
         avg(CAST(total AS DOUBLE)) FILTER (WHERE is_we) AS weekend_mean,
         avg(CAST(total AS DOUBLE)) FILTER (WHERE NOT is_we AND NOT is_hol) AS ordinary_mean
  FROM x GROUP BY ALL
)
SELECT *, CASE WHEN ordinary_mean = 0 THEN NULL ELSE (holiday_mean / ordinary_mean - 1) * 100 END AS holiday_pct,
          CASE WHEN ordinary_mean = 0 THEN NULL ELSE (weekend_mean / ordinary_mean - 1) * 100 END AS weekend_pct
FROM a
