SELECT hospital_name, date_at_hospital, count(*) AS arrivals, count(wait_mins) AS timed,
    avg(wait_mins) AS mean_wait_mins, max(wait_mins) AS max_wait_mins,
    count(*) FILTER (wait_mins > 15) AS over_15, count(*) FILTER (wait_mins > 30) AS over_30,
    count(*) FILTER (wait_mins > 60) AS over_60,
    coalesce(sum(wait_mins - 15) FILTER (wait_mins > 15) / 60, 0) AS lost_hours
FROM ({{handover_waits}})
GROUP BY ALL
