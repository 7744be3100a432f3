SELECT row_id, a.hospital_name, b.hospital_name AS attended_hospital, encntr_id,
    abs(epoch_us(check_in_date_time) - epoch_us(date_time_at_hospital)) AS gap_us
FROM ({{clean_arrivals}}) a JOIN ({{clean_attendances}}) b ON primary_key = ambulance_primary_key
WHERE row_id IN (SELECT row_id FROM ({{link_cascade}}) WHERE match_type = 'unmatched')
    AND NOT contains(primary_key, 'NA') AND gap_us <= 86400e6
    AND b.hospital_name IS NOT NULL AND b.hospital_name IS DISTINCT FROM a.hospital_name
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap_us, encntr_id, b.hospital_name) = 1
