WITH marked AS (
    SELECT *, coalesce(date_time_at_hospital > max(date_time_of_handover) OVER (
        PARTITION BY hospital_name ORDER BY date_time_at_hospital
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM ({{handover_waits}})
    WHERE wait_mins > 0
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY hospital_name ORDER BY date_time_at_hospital) AS episode
    FROM marked
)
SELECT hospital_name, min(date_time_at_hospital) AS started_at, max(date_time_of_handover) AS ended_at,
    count(*) AS ambulances, max(wait_mins) AS longest_wait_mins
FROM numbered
GROUP BY hospital_name, episode
HAVING count(*) > 1
