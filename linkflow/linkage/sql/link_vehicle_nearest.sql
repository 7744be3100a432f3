SELECT row_id, hospital_name, encntr_id, gap_us
FROM ({{backlog_pairs}})
WHERE vehicle_callsign IS NOT DISTINCT FROM cleaned_vehicle_id AND gap_us <= 1800e6
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap_us, encntr_id) = 1
