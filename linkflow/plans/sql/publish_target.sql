WITH readings AS (
    SELECT 'before' AS reading, * FROM handover_imports
    UNION ALL BY NAME SELECT 'after' AS reading, * FROM ({{merge_stage}})
)
SELECT reading, primary_key, hospital_name, date_at_hospital, date_time_of_handover,
    date_time_vehicle_clear, encntr_id, match_type, import_datetime,
    (SELECT count(*) FROM ed_attendances e WHERE e.encntr_id = r.encntr_id) AS attendance_rows
FROM readings r
