WITH versions AS (
    SELECT encntr_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ed_attendances)
    GROUP BY encntr_id
)
SELECT e.*, count(*) OVER (PARTITION BY encntr_id) AS row_count, versions
FROM ed_attendances e JOIN versions USING (encntr_id)
QUALIFY row_number() OVER (
    PARTITION BY encntr_id
    ORDER BY loaded_at DESC, local_patient_identifier DESC, check_in_date_time DESC,
        check_out_date_time DESC, arrival_mode_mnemonic DESC, ambulance_call_identifier DESC,
        conveying_ambulance_trust DESC, conveying_ambulance_trust_code DESC, hospital_name DESC
) = 1
