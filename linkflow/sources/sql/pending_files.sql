SELECT file_name, file_date,
    CASE WHEN file_date IS NULL THEN 'no_date'
        WHEN EXISTS (FROM handover_imports WHERE date_at_hospital = file_date) THEN 'loaded'
        ELSE 'pending' END AS status
FROM ({{dated_files}})
