WITH cells AS (
    FROM (
        SELECT 'old' AS side, COLUMNS(* EXCLUDE (import_datetime))::VARCHAR FROM handover_imports
        UNION ALL
        SELECT 'new', COLUMNS(* EXCLUDE (import_datetime))::VARCHAR FROM handover_stage
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (side, primary_key))))
), changes AS (
    SELECT primary_key,
        coalesce(string_agg(name, ',' ORDER BY name) FILTER (o.value IS DISTINCT FROM n.value), '')
            AS changed_columns,
        (count(o.value) FILTER (n.value IS NULL))::INT AS values_lost
    FROM cells o JOIN cells n USING (primary_key, name)
    WHERE o.side = 'old' AND n.side = 'new'
    GROUP BY primary_key
)
SELECT primary_key,
    CASE WHEN changed_columns IS NULL THEN 'insert'
        WHEN t.date_at_hospital <> s.date_at_hospital THEN 'overwrite_other_day'
        WHEN changed_columns <> '' THEN 'update' ELSE 'unchanged' END AS action,
    changed_columns, values_lost, t.date_at_hospital AS old_date, s.date_at_hospital AS new_date
FROM handover_stage s LEFT JOIN changes USING (primary_key) LEFT JOIN handover_imports t USING (primary_key)
