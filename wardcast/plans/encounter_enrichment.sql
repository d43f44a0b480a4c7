-- Latest extracted row per encounter joined 1:1 with its supplementary record.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY extracted_at DESC) AS rn
                 FROM arrival_extracts WHERE encounter_id IS NOT NULL) WHERE rn = 1
),
d AS (SELECT encounter_id, count(*) AS n, any_value(triage_level) AS triage_level, any_value(triaged_at) AS triaged_at,
             any_value(chief_complaint) AS chief_complaint, any_value(destination) AS destination, any_value(discharged_at) AS discharged_at
      FROM encounter_details GROUP BY ALL)
SELECT b.encounter_id, b.facility_id, b.arrived_at, b.specialty, b.extracted_at,
       CASE WHEN d.n = 1 THEN d.triage_level END AS triage_level, CASE WHEN d.n = 1 THEN d.triaged_at END AS triaged_at,
       CASE WHEN d.n = 1 THEN d.chief_complaint END AS chief_complaint, CASE WHEN d.n = 1 THEN d.destination END AS destination,
       CASE WHEN d.n = 1 THEN d.discharged_at END AS discharged_at,
       CASE WHEN d.n IS NULL THEN 'missing' WHEN d.n = 1 THEN 'matched' ELSE 'duplicate' END AS detail_status
FROM b LEFT JOIN d USING (encounter_id)
