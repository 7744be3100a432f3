WITH near AS (
    SELECT row_id, list(gap_us ORDER BY gap_us) AS gaps
    FROM ({{backlog_pairs}})
    WHERE by_service AND gap_us <= 1800e6
    GROUP BY row_id
)
SELECT row_id, hospital_name, coalesce(len(gaps), 0) AS candidates,
    gaps[1] AS nearest_gap_us, gaps[2] AS second_gap_us
FROM ambulance_arrivals LEFT JOIN near USING (row_id)
