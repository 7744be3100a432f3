WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, NULL::VARCHAR AS hospital),
    pending AS (SELECT *, 1 AS batch FROM ({{pending_files}}) WHERE status = 'pending'),
    warehouse AS (FROM ed_attendances),
    sites AS (SELECT DISTINCT hospital_name, outcome FROM ({{judged_batch}})),
    set_aside AS (
        SELECT file_name, record_no, coalesce(outcome, 'no_hospital') AS reason, hospital_name,
            primary_key
        FROM file_records JOIN pending USING (file_name) LEFT JOIN sites USING (hospital_name)
        UNION ALL BY NAME
        SELECT file_name, status AS reason FROM ({{pending_files}}) WHERE status = 'no_date'
        UNION ALL BY NAME
        SELECT file_name, status AS reason FROM ({{locate_headers}}) SEMI JOIN pending USING (file_name)
    )
FROM set_aside
WHERE reason NOT IN ('loaded', 'ok') AND ({{attendances_yesterday}}) >= 175
    AND (SELECT count(DISTINCT column_name) FROM header_names JOIN pending USING (file_name)) = 34
