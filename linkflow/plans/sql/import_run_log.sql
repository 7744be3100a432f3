WITH {{parsed_files}}, runs AS (
    SELECT run_no, run_time::TIMESTAMP AS run_time, 'Ostlemere General' AS hospital
    FROM (
        VALUES (1, '2025-10-10 08:45:00'), (2, '2025-10-10 09:45:00'),
            (3, '2025-11-10 08:45:00'), (4, '2025-11-10 09:45:00')
    ) AS schedule (run_no, run_time)
), after_first AS (
    WITH target AS (FROM handover_imports), run AS (FROM runs WHERE run_no = 1)
    FROM ({{target_after_timed_run}})
), after_second AS (
    WITH target AS (FROM after_first), run AS (FROM runs WHERE run_no = 2)
    FROM ({{target_after_timed_run}})
), after_third AS (
    WITH target AS (FROM after_second), run AS (FROM runs WHERE run_no = 3)
    FROM ({{target_after_timed_run}})
)
(WITH target AS (FROM handover_imports), run AS (FROM runs WHERE run_no = 1) FROM ({{timed_run_outcome}}))
UNION ALL
(WITH target AS (FROM after_first), run AS (FROM runs WHERE run_no = 2) FROM ({{timed_run_outcome}}))
UNION ALL
(WITH target AS (FROM after_second), run AS (FROM runs WHERE run_no = 3) FROM ({{timed_run_outcome}}))
UNION ALL
(WITH target AS (FROM after_third), run AS (FROM runs WHERE run_no = 4) FROM ({{timed_run_outcome}}))
