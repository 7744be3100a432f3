SELECT file_name, record_no, file_date, hospital_name, primary_key,
    date_time_at_hospital, date_time_of_handover
FROM ({{typed_file_records}}) JOIN ({{dated_files}}) USING (file_name)
WHERE file_date IS NOT NULL
