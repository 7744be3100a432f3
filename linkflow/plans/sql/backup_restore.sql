SELECT hospital_name, date_at_hospital, count(*) AS row_count, count(encntr_id) AS linked,
    min(primary_key) AS first_key, max(primary_key) AS last_key, max(import_datetime) AS last_import
FROM ({{merge_stage}})
GROUP BY ALL
