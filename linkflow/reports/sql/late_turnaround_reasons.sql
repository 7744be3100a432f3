WITH given AS (
    SELECT *, trim(regexp_replace(lower(late_turnaround_reason), '[ \t\r\n]+', ' ', 'g'), ' ') AS reason
    FROM handover_imports
)
SELECT hospital_name, reason, count(*) AS cases,
    count(*) / sum(count(*)) OVER (PARTITION BY hospital_name) AS share,
    avg(date_diff('microsecond', date_time_at_hospital, date_time_vehicle_clear) / 60e6)
        AS mean_turnaround_mins
FROM given
WHERE reason <> ''
GROUP BY hospital_name, reason
