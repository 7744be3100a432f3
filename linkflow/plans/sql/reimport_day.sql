WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, 'Ostlemere General' AS hospital),
    pending AS (SELECT *, 1 AS batch FROM ({{dated_files}}) WHERE file_date = DATE '2025-09-27'),
    warehouse AS (FROM ed_attendances), target AS (FROM handover_imports)
FROM ({{target_after_run}})
