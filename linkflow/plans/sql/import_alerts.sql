WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, NULL::VARCHAR AS hospital),
    pending AS (SELECT *, file_date AS batch FROM ({{pending_files}}) WHERE file_date IS NOT NULL),
    warehouse AS (FROM ed_attendances),
    sites AS (
        SELECT batch AS file_date, count(DISTINCT hospital_name) AS named,
            count(DISTINCT hospital_name) FILTER (outcome = 'loaded') AS passing
        FROM ({{judged_batch}}) GROUP BY batch
    ), headers AS (
        SELECT file_date, file_name, list(column_name) AS names
        FROM header_names JOIN pending USING (file_name) GROUP BY ALL
    ), days AS (
        SELECT file_date, list_distinct(flatten(list(coalesce(names, [])))) AS joint,
            {{extract_column_names}} AS expected
        FROM (SELECT DISTINCT file_date FROM pending) LEFT JOIN headers USING (file_date)
        GROUP BY file_date
    ), blamed AS (
        SELECT file_date, count(*) AS bad, min(file_name) AS first_bad_file
        FROM headers JOIN days USING (file_date)
        WHERE NOT list_has_all(joint, expected) OR NOT list_has_all(expected, names)
        GROUP BY file_date
    )
SELECT file_date, coalesce(named, 0) AS hospitals, coalesce(passing, 0) AS hospitals_passing,
    CASE WHEN fresh < 175 THEN 'stale_feed'
        WHEN len(joint) <> 34 THEN 'wrong_width'
        WHEN passing = 0 THEN 'nothing_loaded'
        WHEN passing < named THEN 'partly_loaded'
        ELSE 'loaded' END AS outcome,
    outcome NOT IN ('loaded', 'partly_loaded') AS failed,
    coalesce(array_to_string(list_sort([n FOR n IN expected IF n NOT IN joint]), ','), '') AS missing,
    coalesce(array_to_string(list_sort([n FOR n IN joint IF n NOT IN expected]), ','), '') AS extra,
    coalesce(bad, 0) AS bad_files, first_bad_file
FROM (SELECT *, ({{attendances_yesterday}}) AS fresh FROM days)
    LEFT JOIN sites USING (file_date) LEFT JOIN blamed USING (file_date)
