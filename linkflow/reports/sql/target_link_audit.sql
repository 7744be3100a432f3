WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY encntr_id) AS uses
    FROM handover_imports
    WHERE encntr_id IS NOT NULL
), audited AS (
    SELECT primary_key, h.hospital_name, h.encntr_id, match_type, uses > 1 AS shared,
        count(e.encntr_id) = 0 AS orphan,
        NOT orphan AND count(*) FILTER (e.hospital_name = h.hospital_name) = 0 AS other_hospital,
        NOT orphan AND count(*) FILTER (
            abs(date_diff('microsecond', date_time_at_hospital, check_in_date_time))
                <= CASE match_type WHEN 'primary_key' THEN 86400e6 ELSE 1800e6 END
        ) = 0 AS outside_window
    FROM stored h LEFT JOIN ed_attendances e ON h.encntr_id = e.encntr_id
    GROUP BY primary_key, h.hospital_name, h.encntr_id, match_type, uses
)
SELECT primary_key, problem, hospital_name, encntr_id, match_type
FROM audited UNPIVOT (found FOR problem IN (shared, orphan, other_hospital, outside_window))
WHERE found
