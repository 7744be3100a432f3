SELECT hospital_name, date_at_hospital, count(*) AS arrivals,
    count(*) FILTER (match_type = 'primary_key') AS by_key,
    count(*) FILTER (match_type = 'vehicle_id/arrival_time') AS by_vehicle,
    count(*) FILTER (match_type = 'call_id/arrival_time') AS by_call,
    count(*) FILTER (match_type = 'arrival time only') AS by_time,
    count(*) FILTER (match_type = 'unmatched') AS unmatched,
    (by_key + by_vehicle + by_call + by_time) / arrivals AS match_rate, by_key / arrivals AS exact_rate
FROM handover_imports
GROUP BY hospital_name, date_at_hospital
