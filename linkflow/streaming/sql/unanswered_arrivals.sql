SELECT row_id, hospital_name, primary_key, date_time_at_hospital
FROM ({{clean_arrivals}})
WHERE hospital_name IS NOT NULL AND date_time_at_hospital IS NOT NULL AND row_id NOT IN (
    SELECT row_id
    FROM ({{backlog_pairs}})
    WHERE gap_us <= 1800e6 AND (call_number = cleaned_call_id OR vehicle_callsign = cleaned_vehicle_id)
)
