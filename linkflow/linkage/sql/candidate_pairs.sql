-- The pairs of `arrivals` and `attendances` that some rule could link, with a window of up to an hour.
WITH close_in_time AS (
    SELECT a.row_id, b.*
    FROM (
        SELECT *, date_trunc('hour', date_time_at_hospital) + to_hours(unnest([-1, 0, 1])) AS hour
        FROM arrivals
    ) a JOIN attendances b
        ON a.hospital_name = b.hospital_name AND a.hour = date_trunc('hour', b.check_in_date_time)
    WHERE a.primary_key <> b.ambulance_primary_key
), equal_in_key AS (
    SELECT a.row_id, b.*
    FROM arrivals a JOIN attendances b
        ON a.hospital_name = b.hospital_name AND a.primary_key = b.ambulance_primary_key
)
SELECT p.*, primary_key, call_number, vehicle_callsign,
    conveying_ambulance_trust IS NOT DISTINCT FROM 'Varrowdale Ambulance Service' AS by_service,
    epoch_us(check_in_date_time) - epoch_us(date_time_at_hospital) AS lag_us, abs(lag_us) AS gap_us
FROM (FROM close_in_time UNION ALL FROM equal_in_key) p JOIN arrivals USING (row_id)
WHERE gap_us <= 86400e6
