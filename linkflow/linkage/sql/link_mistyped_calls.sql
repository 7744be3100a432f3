WITH firm AS (FROM ({{link_cascade}}) WHERE match_type NOT IN ('unmatched', 'arrival time only'))
SELECT row_id, hospital_name, call_number, encntr_id, cleaned_call_id, gap_us
FROM ({{backlog_pairs}}) ANTI JOIN firm USING (row_id) ANTI JOIN firm f USING (hospital_name, encntr_id)
WHERE gap_us <= 1800e6
    AND damerau_levenshtein(regexp_replace(call_number, '\D', 'x', 'g'), cleaned_call_id) = 1
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap_us, encntr_id, cleaned_call_id) = 1
