WITH texts AS (
    FROM (
        SELECT row_id, hospital_name, COLUMNS('^(date|extract|time|a2h)_|mins$|_breach$|_count$')
        FROM ambulance_arrivals
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, hospital_name))))
), readings AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NOT NULL FROM ({{clean_arrivals}}))
    UNPIVOT (was_read FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT hospital_name, column_name, count(*) - count(text) AS missing,
    count(text) FILTER (NOT was_read) AS unreadable, count(*) FILTER (was_read) AS readable,
    min(text) FILTER (NOT was_read) AS example
FROM texts JOIN readings USING (row_id, column_name)
GROUP BY ALL
