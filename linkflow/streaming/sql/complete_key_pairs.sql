WITH feed AS (FROM ed_attendances)
SELECT row_id, hospital_name, primary_key, encntr_id,
    abs(date_diff('microsecond', date_time_at_hospital, check_in_date_time)) AS gap_us
FROM ({{clean_arrivals}}) JOIN ({{identified_attendances}}) USING (hospital_name)
WHERE primary_key = base_key AND NOT contains(primary_key, 'NA') AND gap_us <= 86400e6
