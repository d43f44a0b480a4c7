-- The arrivals history after the latest valid extraction of each encounter is merged in.
WITH v AS (
  SELECT DISTINCT * FROM arrival_extracts
  WHERE encounter_id IS NOT NULL AND facility_id IS NOT NULL AND arrived_at IS NOT NULL
    AND arrived_at >= CAST(CAST(extracted_at AS DATE) - 7 AS TIMESTAMP) AND arrived_at < extracted_at
),
wn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at DESC) AS rn FROM v) WHERE rn = 1)
SELECT coalesce(a.encounter_id, wn.encounter_id) AS encounter_id,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.facility_id ELSE a.facility_id END AS facility_id,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.arrived_at ELSE a.arrived_at END AS arrived_at,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.specialty ELSE a.specialty END AS specialty,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.arrival_hour ELSE a.arrival_hour END AS arrival_hour,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.weekday ELSE a.weekday END AS weekday,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.patient_age ELSE a.patient_age END AS patient_age,
       a.patient_sex,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.arrival_mode ELSE a.arrival_mode END AS arrival_mode,
       a.municipality, a.triage_level, a.destination, a.discharged_at,
       CASE WHEN wn.encounter_id IS NOT NULL THEN wn.extracted_at ELSE a.loaded_at END AS loaded_at
FROM arrivals a FULL OUTER JOIN wn ON a.encounter_id = wn.encounter_id
