SELECT row_id, hospital_name, primary_key, encntr_id, gap_us
FROM ({{backlog_pairs}})
WHERE primary_key = ambulance_primary_key
