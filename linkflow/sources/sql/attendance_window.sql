WITH pending AS (FROM ({{pending_files}}) WHERE status = 'pending')
SELECT * EXCLUDE (loaded_at)
FROM ed_attendances
WHERE check_in_date_time
    BETWEEN (SELECT min(file_date) - 1 FROM pending) AND (SELECT max(file_date) + 2 FROM pending)
