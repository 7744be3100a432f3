WITH events AS (
    SELECT *, unnest(['notified_rolled', 'handover_rolled', 'clear_rolled']) AS problem,
        unnest([date_time_hospital_notified, date_time_of_handover, date_time_vehicle_clear]) AS event
    FROM handover_imports
)
SELECT primary_key, problem, hospital_name,
    date_diff('microsecond', date_time_at_hospital, event) / 60e6 AS minutes
FROM events
WHERE event::DATE > date_time_at_hospital::DATE AND event > date_time_at_hospital + INTERVAL 12 HOUR
UNION ALL
SELECT primary_key, 'clear_before_handover', hospital_name,
    date_diff('microsecond', date_time_vehicle_clear, date_time_of_handover) / 60e6
FROM handover_imports
WHERE date_time_vehicle_clear < date_time_of_handover
UNION ALL
SELECT primary_key, 'over_a_day', hospital_name, overall_turnaround_tim_emins
FROM handover_imports
WHERE overall_turnaround_tim_emins >= 1440
