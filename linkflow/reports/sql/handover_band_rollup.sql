SELECT CASE grouping(hospital_area, hospital_name) WHEN 0 THEN 'hospital' WHEN 1 THEN 'area'
        ELSE 'all' END AS level,
    hospital_area, hospital_name, count(*) AS arrivals,
    count(*) FILTER (wait_mins <= 15) AS up_to_15,
    count(*) FILTER (wait_mins > 15 AND wait_mins <= 30) AS from_15_to_30,
    count(*) FILTER (wait_mins > 30 AND wait_mins <= 60) AS from_30_to_60,
    count(*) FILTER (wait_mins > 60 AND wait_mins <= 120) AS from_60_to_120,
    count(*) FILTER (wait_mins > 120) AS over_120, count(*) - count(wait_mins) AS untimed,
    count(*) FILTER (wait_mins > 45) AS over_45
FROM ({{handover_waits}})
GROUP BY ROLLUP (hospital_area, hospital_name)
