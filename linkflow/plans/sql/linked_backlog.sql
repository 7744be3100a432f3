-- The rows that a backfill stages.
WITH arrivals AS (
    FROM ({{clean_arrivals}})
    WHERE hospital_name IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY primary_key)
), attendances AS (
    {{clean_attendances}}
), rules AS (
    SELECT 1800 AS window_s, true AS one_to_one
)
SELECT a.* EXCLUDE (row_id), encntr_id, match_type, TIMESTAMP '2025-11-10 09:45:00' AS import_datetime
FROM arrivals a JOIN ({{tiered_links}}) USING (row_id)
