-- The cascade over `arrivals` and `attendances`, under `rules` (window_s, one_to_one).
WITH pairs AS (
    SELECT *, row_number() OVER (ORDER BY gap_us, encntr_id, row_id) AS rank,
        gap_us <= (SELECT window_s FROM rules) * 1e6 AS near,
        (SELECT one_to_one FROM rules) AS one_to_one
    FROM ({{candidate_pairs}})
), by_key AS (
    FROM (
        FROM pairs WHERE primary_key = ambulance_primary_key
        QUALIFY NOT one_to_one OR rank = min(rank) OVER (PARTITION BY row_id)
    ) QUALIFY NOT one_to_one OR rank = min(rank) OVER (PARTITION BY hospital_name, encntr_id)
), after_key AS (
    FROM pairs ANTI JOIN by_key USING (row_id) ANTI JOIN by_key k USING (hospital_name, encntr_id)
    WHERE near
), by_vehicle AS (
    FROM (
        FROM after_key WHERE vehicle_callsign IS NOT DISTINCT FROM cleaned_vehicle_id
        QUALIFY rank = min(rank) OVER (PARTITION BY row_id)
    ) QUALIFY NOT one_to_one OR rank = min(rank) OVER (PARTITION BY hospital_name, encntr_id)
), after_vehicle AS (
    FROM after_key
    ANTI JOIN by_vehicle USING (row_id) ANTI JOIN by_vehicle v USING (hospital_name, encntr_id)
), by_call AS (
    FROM (
        FROM after_vehicle WHERE call_number IS NOT DISTINCT FROM cleaned_call_id
        QUALIFY rank = min(rank) OVER (PARTITION BY hospital_name, call_number)
    ) QUALIFY NOT one_to_one OR rank = min(rank) OVER (PARTITION BY hospital_name, encntr_id)
), after_call AS (
    FROM after_vehicle
    ANTI JOIN by_call USING (row_id) ANTI JOIN by_call c USING (hospital_name, encntr_id)
), by_time AS (
    FROM (FROM after_call WHERE by_service QUALIFY rank = min(rank) OVER (PARTITION BY row_id))
    QUALIFY rank = min(rank) OVER (PARTITION BY hospital_name, encntr_id)
), kept AS (
    SELECT row_id, encntr_id, gap_us, 'primary_key' AS tier FROM by_key
    UNION ALL SELECT row_id, encntr_id, gap_us, 'vehicle_id/arrival_time' FROM by_vehicle
    UNION ALL SELECT row_id, encntr_id, gap_us, 'call_id/arrival_time' FROM by_call
    UNION ALL SELECT row_id, encntr_id, gap_us, 'arrival time only' FROM by_time
)
SELECT row_id, hospital_name, primary_key, encntr_id, coalesce(tier, 'unmatched') AS match_type, gap_us
FROM arrivals LEFT JOIN kept USING (row_id)
