SELECT h.hospital_name, date_trunc('week', date_time_at_hospital)::DATE AS week_start,
    row_number() OVER (
        PARTITION BY h.hospital_name, week_start ORDER BY wait_mins DESC, primary_key
    )::INT AS position,
    primary_key, wait_mins, encntr_id, local_patient_identifier, late_turnaround_reason
FROM ({{handover_waits}}) h LEFT JOIN ({{latest_attendances}}) USING (encntr_id)
WHERE wait_mins IS NOT NULL
QUALIFY position <= 10
