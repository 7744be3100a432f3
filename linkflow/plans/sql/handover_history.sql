WITH loads AS (
    SELECT *, 1 AS from_load FROM handover_imports
    UNION ALL BY NAME SELECT *, 2 AS from_load FROM handover_stage
    UNION ALL BY NAME SELECT *, 3 AS from_load FROM ({{linked_backlog}})
), compared AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (import_datetime, from_load))) AS content FROM loads
), opening AS (
    FROM compared
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY primary_key ORDER BY from_load)
)
SELECT * EXCLUDE (from_load, content), (row_number() OVER story)::INT AS version, from_load,
    lead(from_load) OVER story AS to_load,
    CASE WHEN lead(hospital_name) OVER story <> hospital_name
            OR lead(date_at_hospital) OVER story <> date_at_hospital THEN 'key_reuse'
        WHEN to_load IS NOT NULL THEN 'correction' END AS ended_by
FROM opening
WINDOW story AS (PARTITION BY primary_key ORDER BY from_load)
