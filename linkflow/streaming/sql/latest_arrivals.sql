SELECT * EXCLUDE (row_id), row_id, count(*) OVER (PARTITION BY primary_key) AS received
FROM ({{clean_arrivals}})
QUALIFY row_id = max(row_id) OVER (PARTITION BY primary_key)
