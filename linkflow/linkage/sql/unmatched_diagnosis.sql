WITH unmatched AS (
    SELECT row_id, hospital_name, date_time_at_hospital
    FROM ({{clean_arrivals}})
    WHERE row_id IN (SELECT row_id FROM ({{link_cascade}}) WHERE match_type = 'unmatched')
), gaps AS (
    SELECT *, abs(epoch_us(check_in_date_time) - epoch_us(date_time_at_hospital)) AS gap
    FROM unmatched LEFT JOIN ({{clean_attendances}}) USING (hospital_name)
)
SELECT row_id, hospital_name,
    CASE WHEN hospital_name IS NULL THEN 'no_hospital'
        WHEN date_time_at_hospital IS NULL THEN 'no_time'
        WHEN min(gap) FILTER (conveying_ambulance_trust = 'Varrowdale Ambulance Service') <= 1800e6
            THEN 'lost_contest'
        WHEN min(gap) <= 1800e6 THEN 'other_trust'
        ELSE 'none_near' END AS reason,
    (min([gap, encntr_id]) FILTER (gap IS NOT NULL))[2] AS nearest_encntr_id, min(gap) AS gap_us
FROM gaps
GROUP BY row_id, hospital_name, date_time_at_hospital
