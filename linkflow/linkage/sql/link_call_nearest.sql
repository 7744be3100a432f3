SELECT hospital_name, call_number, row_id, encntr_id, gap_us
FROM ({{backlog_pairs}})
WHERE call_number IS NOT DISTINCT FROM cleaned_call_id AND gap_us <= 1800e6
QUALIFY row_number() OVER (
    PARTITION BY hospital_name, call_number ORDER BY gap_us, encntr_id, row_id
) = 1
