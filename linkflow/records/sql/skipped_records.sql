SELECT file_name, record_no, r.hospital_name, r.primary_key,
    CASE WHEN t.primary_key IS NULL THEN 'absent'
        WHEN r.hospital_name IS NOT DISTINCT FROM t.hospital_name
            AND r.date_time_at_hospital IS NOT DISTINCT FROM t.date_time_at_hospital
            AND r.date_time_hospital_notified IS NOT DISTINCT FROM t.date_time_hospital_notified
            AND r.date_time_of_handover IS NOT DISTINCT FROM t.date_time_of_handover
            AND r.date_time_vehicle_clear IS NOT DISTINCT FROM t.date_time_vehicle_clear THEN 'same'
        ELSE 'differs' END AS status
FROM ({{typed_file_records}}) r LEFT JOIN handover_imports t ON r.primary_key = t.primary_key
WHERE file_name IN (SELECT file_name FROM ({{pending_files}}) WHERE status = 'loaded')
