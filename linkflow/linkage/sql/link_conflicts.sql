WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS arrival_links,
        count(*) OVER (PARTITION BY hospital_name, encntr_id) AS attendance_links
    FROM ({{link_cascade}})
    WHERE encntr_id IS NOT NULL
)
SELECT row_id, encntr_id, hospital_name, primary_key, match_type, min(gap_us) AS gap_us,
    arrival_links, attendance_links
FROM counted
WHERE arrival_links > 1 OR attendance_links > 1
GROUP BY ALL
