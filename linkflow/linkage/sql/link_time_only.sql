WITH picks AS (
    FROM ({{backlog_pairs}})
    WHERE by_service AND gap_us <= 1800e6
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY gap_us, encntr_id) = 1
)
SELECT row_id, hospital_name, encntr_id, gap_us
FROM picks
QUALIFY row_number() OVER (PARTITION BY hospital_name, encntr_id ORDER BY gap_us, row_id) = 1
