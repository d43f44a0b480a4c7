-- Fill rate and distinct non-null values of every arrivals column, most filled first.
WITH n AS (SELECT count(*) AS total FROM arrivals),
p AS (
  SELECT 'encounter_id' AS column_name, count(encounter_id) AS non_null, count(DISTINCT encounter_id) AS distinct_values FROM arrivals
  UNION ALL SELECT 'facility_id', count(facility_id), count(DISTINCT facility_id) FROM arrivals
  UNION ALL SELECT 'arrived_at', count(arrived_at), count(DISTINCT arrived_at) FROM arrivals
  UNION ALL SELECT 'specialty', count(specialty), count(DISTINCT specialty) FROM arrivals
  UNION ALL SELECT 'arrival_hour', count(arrival_hour), count(DISTINCT arrival_hour) FROM arrivals
  UNION ALL SELECT 'weekday', count(weekday), count(DISTINCT weekday) FROM arrivals
  UNION ALL SELECT 'patient_age', count(patient_age), count(DISTINCT patient_age) FROM arrivals
  UNION ALL SELECT 'patient_sex', count(patient_sex), count(DISTINCT patient_sex) FROM arrivals
  UNION ALL SELECT 'arrival_mode', count(arrival_mode), count(DISTINCT arrival_mode) FROM arrivals
  UNION ALL SELECT 'municipality', count(municipality), count(DISTINCT municipality) FROM arrivals
  UNION ALL SELECT 'triage_level', count(triage_level), count(DISTINCT triage_level) FROM arrivals
  UNION ALL SELECT 'destination', count(destination), count(DISTINCT destination) FROM arrivals
  UNION ALL SELECT 'discharged_at', count(discharged_at), count(DISTINCT discharged_at) FROM arrivals
  UNION ALL SELECT 'loaded_at', count(loaded_at), count(DISTINCT loaded_at) FROM arrivals
), q AS (
  SELECT column_name, CAST(non_null AS BIGINT) AS non_null,
         round(CAST(non_null AS DECIMAL(38, 10)) * 100 / total, 1)::DOUBLE AS pct_filled,
         CAST(distinct_values AS BIGINT) AS distinct_values
  FROM p, n
)
SELECT *, CAST(row_number() OVER (ORDER BY pct_filled DESC, column_name) AS INTEGER) AS rank FROM q
