-- The two common table expressions for what had arrived by the time of a `run` on `target`.
pending AS (
    SELECT file_name, file_date, 1 AS batch
    FROM ({{dated_files}}) ANTI JOIN target ON file_date = date_at_hospital
    WHERE file_date IS NOT NULL AND landed_at <= (SELECT run_time FROM run)
), warehouse AS (
    FROM ed_attendances WHERE loaded_at <= (SELECT run_time FROM run)
)
