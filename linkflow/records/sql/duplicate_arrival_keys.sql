WITH sent AS (SELECT row_id, [{{extract_columns}}] AS version FROM ambulance_arrivals)
SELECT primary_key, count(*) AS n, count(DISTINCT version) AS versions,
    count(DISTINCT [date_at_hospital]) AS days, count(DISTINCT [hospital_name]) AS hospitals,
    CASE WHEN versions = 1 THEN 'resend' WHEN days = 1 AND hospitals = 1 THEN 'correction'
        ELSE 'reuse' END AS kind,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ({{clean_arrivals}}) JOIN sent USING (row_id)
GROUP BY primary_key
HAVING n > 1
