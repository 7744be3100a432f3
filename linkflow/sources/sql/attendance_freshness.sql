WITH runs AS (
    SELECT unnest([day + INTERVAL '8:45:00', day + INTERVAL '9:45:00']) AS run_time
    FROM generate_series(TIMESTAMP '2025-09-02', TIMESTAMP '2025-11-10', INTERVAL 1 DAY) AS days(day)
), per_hospital AS (
    SELECT run_time, hospital_name,
        count(*) FILTER (loaded_at <= run_time) AS loaded, count(*) FILTER (loaded_at > run_time) AS late
    FROM runs LEFT JOIN ed_attendances ON check_in_date_time::DATE = run_time::DATE - 1
    GROUP BY ALL
)
SELECT run_time, sum(loaded)::BIGINT AS attendances, sum(loaded) >= 175 AS passed,
    sum(late)::BIGINT AS still_to_come, count(hospital_name) FILTER (loaded >= 175) AS hospitals_passing
FROM per_hospital
GROUP BY run_time
