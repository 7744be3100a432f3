SELECT primary_key, h.hospital_name, match_type, encntr_id, local_patient_identifier, wait_mins,
    date_diff('microsecond', date_time_at_hospital, check_in_date_time) / 60e6 AS check_in_lag_mins,
    date_diff('microsecond', check_in_date_time, check_out_date_time) / 60e6 AS ed_mins,
    date_diff('microsecond', date_time_at_hospital, check_out_date_time) / 60e6 AS total_mins
FROM ({{handover_waits}}) h LEFT JOIN ({{latest_attendances}}) USING (encntr_id)
