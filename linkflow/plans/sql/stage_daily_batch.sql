WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, 'Ostlemere General' AS hospital),
    pending AS (SELECT *, 1 AS batch FROM ({{pending_files}}) WHERE status = 'pending'),
    warehouse AS (FROM ed_attendances)
SELECT * EXCLUDE (row_id, batch, outcome) FROM ({{judged_batch}})
