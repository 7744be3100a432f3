WITH waits AS (
    SELECT hospital_name, date_trunc('hour', date_time_at_hospital) AS hour_start,
        date_diff('microsecond', date_time_at_hospital, date_time_of_handover) / 60e6 AS wait_mins
    FROM ({{clean_arrivals}})
    WHERE date_time_at_hospital IS NOT NULL
)
SELECT hospital_name, hour_start, count(*) AS arrivals, count(wait_mins) AS timed,
    count(*) FILTER (wait_mins > 30) AS over_30,
    avg(wait_mins) AS mean_wait_mins, max(wait_mins) AS max_wait_mins
FROM waits
GROUP BY ALL
