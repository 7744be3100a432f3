SELECT row_id, hospital_name, primary_key,
    if(hospital_name IS NULL, 'no_hospital', 'superseded') AS reason,
    if(hospital_name IS NULL, NULL, last_row_id) AS superseded_by
FROM (
    SELECT *, max(row_id) OVER (PARTITION BY primary_key, hospital_name IS NULL) AS last_row_id
    FROM ({{clean_arrivals}})
)
WHERE hospital_name IS NULL OR row_id < last_row_id
