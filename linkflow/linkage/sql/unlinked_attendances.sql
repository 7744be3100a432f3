SELECT hospital_name, encntr_id, min(check_in_date_time) AS check_in_date_time,
    bool_or(cleaned_call_id IS NOT NULL OR cleaned_vehicle_id IS NOT NULL) AS has_reference
FROM ({{clean_attendances}}) b ANTI JOIN ({{link_cascade}}) USING (hospital_name, encntr_id)
WHERE hospital_name IS NOT NULL AND conveying_ambulance_trust = 'Varrowdale Ambulance Service'
    AND date_trunc('month', b.check_in_date_time) = DATE '2025-10-01'
GROUP BY ALL
