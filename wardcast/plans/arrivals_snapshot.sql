-- Every arrivals row with its calendar arrival date.
SELECT encounter_id, facility_id, arrived_at, CAST(arrived_at AS DATE) AS arrival_date, specialty, arrival_hour, weekday,
       patient_age, patient_sex, arrival_mode, municipality, triage_level, destination, discharged_at, loaded_at
FROM arrivals
