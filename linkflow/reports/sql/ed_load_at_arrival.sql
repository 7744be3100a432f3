SELECT primary_key, h.hospital_name,
    count(*) FILTER (check_out_date_time > date_time_at_hospital) AS patients_present,
    count(*) FILTER (check_in_date_time > date_time_at_hospital - INTERVAL 1 HOUR)
        AS checked_in_last_hour,
    wait_mins
FROM ({{handover_waits}}) h LEFT JOIN ({{latest_attendances}}) e
    ON h.hospital_name = e.hospital_name AND check_in_date_time <= date_time_at_hospital
WHERE date_time_at_hospital IS NOT NULL
GROUP BY ALL
