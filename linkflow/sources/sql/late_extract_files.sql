WITH seen AS (
    SELECT file_date, landed_at,
        (SELECT min(import_datetime) FROM handover_imports WHERE date_at_hospital = file_date)
            AS first_loaded_at
    FROM ({{dated_files}})
    WHERE file_date IS NOT NULL
)
SELECT file_date, first_loaded_at, count(*) AS files,
    count(*) FILTER (landed_at > first_loaded_at) AS late_files, max(landed_at) AS last_landed_at
FROM seen
GROUP BY ALL
