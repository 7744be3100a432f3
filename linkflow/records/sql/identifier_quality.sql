WITH feed AS (FROM ed_attendances), found AS (
    SELECT hospital_name, date_trunc('week', check_in_date_time)::DATE AS week_start,
        cleaned_call_id IS NOT NULL AS has_call, cleaned_vehicle_id IS NOT NULL AS has_vehicle,
        ambulance_id_original IS NOT NULL AS has_text
    FROM ({{identified_attendances}})
)
SELECT hospital_name, week_start, count(*) AS attendances,
    count(*) FILTER (has_call AND has_vehicle) AS with_both,
    count(*) FILTER (has_call AND NOT has_vehicle) AS call_only,
    count(*) FILTER (has_vehicle AND NOT has_call) AS vehicle_only,
    count(*) FILTER (has_text AND NOT has_call AND NOT has_vehicle) AS unreadable,
    count(*) FILTER (NOT has_text) AS absent, with_both / attendances AS complete_share
FROM found
GROUP BY hospital_name, week_start
