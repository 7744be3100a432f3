WITH RECURSIVE arrivals AS ({{clean_arrivals}}), attendances AS ({{clean_attendances}}), ties AS (
    SELECT row_id, hospital_name, encntr_id
    FROM arrivals JOIN attendances USING (hospital_name)
    WHERE call_number = cleaned_call_id
        AND abs(epoch_us(check_in_date_time) - epoch_us(date_time_at_hospital)) <= 86400e6
    UNION
    SELECT row_id, hospital_name, encntr_id
    FROM arrivals JOIN attendances USING (hospital_name)
    WHERE vehicle_callsign = cleaned_vehicle_id
        AND abs(epoch_us(check_in_date_time) - epoch_us(date_time_at_hospital)) <= 1800e6
), neighbours AS (
    SELECT DISTINCT a.row_id, b.row_id AS other FROM ties a JOIN ties b USING (hospital_name, encntr_id)
), reach(start, row_id) AS (
    SELECT row_id, row_id FROM arrivals
    UNION
    SELECT start, other FROM reach JOIN neighbours USING (row_id)
), members AS (
    SELECT row_id, min(start) AS cluster_id FROM reach GROUP BY row_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT row_id) AS arrivals, count(DISTINCT encntr_id) AS attendances
    FROM members LEFT JOIN ties USING (row_id)
    GROUP BY cluster_id
)
FROM members JOIN sizes USING (cluster_id)
