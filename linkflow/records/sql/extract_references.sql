WITH feed AS (FROM ed_attendances)
SELECT encntr_id, hospital_name, ambulance_id_original, cleaned_call_id, cleaned_vehicle_id, base_key
FROM ({{identified_attendances}})
