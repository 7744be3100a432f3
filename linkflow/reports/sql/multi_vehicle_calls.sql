SELECT call_number, date_of_call, count(*) AS vehicles, count(DISTINCT hospital_name) AS hospitals,
    count(DISTINCT encntr_id) AS attendances, count(*) FILTER (match_type = 'unmatched') AS unmatched,
    date_diff('microsecond', min(date_time_at_hospital), max(date_time_at_hospital)) / 60e6
        AS spread_mins
FROM handover_imports
WHERE call_number IS NOT NULL AND date_of_call IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
