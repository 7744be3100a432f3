WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, NULL::VARCHAR AS hospital),
    pending AS (SELECT *, file_date AS batch FROM ({{pending_files}}) WHERE status = 'pending'),
    warehouse AS (FROM ed_attendances), target AS (FROM handover_imports)
FROM ({{target_after_run}})
