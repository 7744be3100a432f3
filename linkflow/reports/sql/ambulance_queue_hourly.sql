WITH hours AS (
    SELECT *, unnest(
        range(date_trunc('hour', date_time_at_hospital), date_time_of_handover, INTERVAL 1 HOUR)
    ) AS hour_start
    FROM handover_imports
    WHERE date_time_of_handover > date_time_at_hospital
), spells AS (
    SELECT primary_key, hospital_name, hour_start, greatest(date_time_at_hospital, hour_start) AS since,
        least(date_time_of_handover, hour_start + INTERVAL 1 HOUR) AS until
    FROM hours
), queued AS (
    SELECT a.*, count(*) AS waiting
    FROM spells a JOIN spells b USING (hospital_name, hour_start)
    WHERE b.since <= a.since AND a.since < b.until
    GROUP BY ALL
)
SELECT hospital_name, hour_start, count(*) AS ambulances, max(waiting) AS peak_waiting,
    sum(date_diff('microsecond', since, until)) / 60e6 AS waiting_mins
FROM queued
GROUP BY ALL
