WITH {{parsed_files}}, after_first_run AS (
    WITH target AS (FROM handover_imports),
        run AS (SELECT TIMESTAMP '2025-11-10 08:45:00' AS run_time, 'Ostlemere General' AS hospital)
    FROM ({{target_after_timed_run}})
), after_second_run AS (
    WITH target AS (FROM after_first_run),
        run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, 'Ostlemere General' AS hospital)
    FROM ({{target_after_timed_run}})
)
FROM after_second_run
