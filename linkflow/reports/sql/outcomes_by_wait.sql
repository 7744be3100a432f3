WITH visits AS ({{latest_attendances}}), stays AS (
    SELECT h.hospital_name,
        CASE WHEN wait_mins <= 15 THEN 'up_to_15' WHEN wait_mins <= 30 THEN 'from_15_to_30'
            WHEN wait_mins <= 60 THEN 'from_30_to_60' WHEN wait_mins <= 120 THEN 'from_60_to_120'
            ELSE 'over_120' END AS wait_band,
        date_diff('microsecond', check_in_date_time, check_out_date_time) / 60e6 AS ed_mins,
        EXISTS (
            FROM visits later
            WHERE later.hospital_name = v.hospital_name AND later.encntr_id <> v.encntr_id
                AND later.local_patient_identifier = v.local_patient_identifier
                AND later.check_in_date_time > v.check_out_date_time
                AND later.check_in_date_time <= v.check_out_date_time + INTERVAL 168 HOUR
        ) AS came_back
    FROM ({{handover_waits}}) h JOIN visits v USING (encntr_id)
    WHERE wait_mins IS NOT NULL
)
SELECT hospital_name, wait_band, count(*) AS handovers, count(*) FILTER (ed_mins > 0) AS completed,
    avg(ed_mins) FILTER (ed_mins > 0) AS mean_ed_mins,
    count(*) FILTER (ed_mins > 0 AND came_back) AS returned,
    returned / nullif(completed, 0) AS return_share
FROM stays
GROUP BY hospital_name, wait_band
