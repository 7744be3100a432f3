WITH conveyances AS (
    SELECT primary_key, h.hospital_name, local_patient_identifier, date_time_at_hospital AS arrived
    FROM handover_imports h JOIN ({{latest_attendances}}) USING (encntr_id)
    WHERE date_time_at_hospital IS NOT NULL AND local_patient_identifier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encntr_id ORDER BY date_time_at_hospital, primary_key) = 1
)
SELECT * EXCLUDE (arrived), lag(primary_key) OVER patient AS previous_key,
    date_diff('microsecond', lag(arrived) OVER patient, arrived) / 3600e6 AS hours_since,
    row_number() OVER patient AS conveyance_no
FROM conveyances
WINDOW patient AS (PARTITION BY hospital_name, local_patient_identifier ORDER BY arrived, primary_key)
QUALIFY hours_since <= 168
