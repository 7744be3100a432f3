WITH arrivals AS (
    SELECT * EXCLUDE (encntr_id, match_type), primary_key AS row_id
    FROM handover_imports
    WHERE match_type = 'unmatched'
), attendances AS (
    FROM ({{clean_attendances}}) ANTI JOIN handover_imports USING (encntr_id)
), rules AS (
    SELECT 1800 AS window_s, true AS one_to_one
)
SELECT primary_key, t.hospital_name, coalesce(l.encntr_id, t.encntr_id) AS encntr_id, l.match_type,
    CASE WHEN l.encntr_id IS NULL THEN t.import_datetime ELSE TIMESTAMP '2025-11-10 09:45:00' END
        AS import_datetime
FROM ({{tiered_links}}) l JOIN handover_imports t USING (primary_key)
