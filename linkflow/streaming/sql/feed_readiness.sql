SELECT check_in_date_time::DATE AS check_in_day, count(*) AS attendances,
    list(loaded_at ORDER BY loaded_at)[175] AS ready_at,
    coalesce(ready_at <= check_in_day + 1 + INTERVAL '8:45:00', false) AS in_time
FROM ed_attendances
WHERE check_in_date_time IS NOT NULL
GROUP BY check_in_day
