-- The ambulance attendances among the rows of `feed`, repeated keys numbered.
SELECT encntr_id, hospital_name, check_in_date_time, conveying_ambulance_trust,
    cleaned_call_id, cleaned_vehicle_id,
    CASE WHEN contains(base_key, 'NA') OR count(*) OVER same_key = 1 THEN base_key
        ELSE base_key || ' - dupe ' || row_number() OVER (
            same_key ORDER BY check_in_date_time, encntr_id, conveying_ambulance_trust
        ) END AS ambulance_primary_key
FROM ({{identified_attendances}})
WINDOW same_key AS (PARTITION BY hospital_name, base_key)
