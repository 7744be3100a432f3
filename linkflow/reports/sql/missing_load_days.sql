WITH calendar AS (
    SELECT hospital_name, unnest((
        SELECT generate_series(min(date_at_hospital), max(date_at_hospital), INTERVAL 1 DAY)
        FROM handover_imports
    ))::DATE AS date_at_hospital
    FROM (SELECT DISTINCT hospital_name FROM handover_imports)
), missing AS (
    SELECT *, date_at_hospital
        - row_number() OVER (PARTITION BY hospital_name ORDER BY date_at_hospital)::INT AS stretch
    FROM calendar ANTI JOIN handover_imports USING (hospital_name, date_at_hospital)
)
SELECT hospital_name, min(date_at_hospital) AS first_day, max(date_at_hospital) AS last_day,
    count(*)::INT AS days
FROM missing
GROUP BY hospital_name, stretch
