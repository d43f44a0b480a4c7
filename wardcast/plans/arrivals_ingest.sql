-- Encounters appended by the insert-only nightly load, from their earliest valid batch.
WITH v AS (
  SELECT DISTINCT * FROM arrival_extracts
  WHERE encounter_id IS NOT NULL AND facility_id IS NOT NULL AND arrived_at IS NOT NULL
    AND arrived_at >= CAST(CAST(extracted_at AS DATE) - 7 AS TIMESTAMP) AND arrived_at < extracted_at
),
fst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at) AS rn FROM v) WHERE rn = 1),
app AS (
  SELECT encounter_id, facility_id, arrived_at, specialty, arrival_hour, weekday, patient_age, arrival_mode, extracted_at AS loaded_at
  FROM fst WHERE encounter_id NOT IN (SELECT encounter_id FROM arrivals WHERE encounter_id IS NOT NULL)
)
SELECT * FROM app
