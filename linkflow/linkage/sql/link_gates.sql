WITH sent AS (
    SELECT hospital_name, count(*) AS n, count(DISTINCT primary_key) AS keys
    FROM ({{clean_arrivals}})
    GROUP BY ALL
), claimed AS (
    SELECT hospital_name, count(*) AS n, count(DISTINCT ambulance_primary_key) AS keys
    FROM ({{clean_attendances}})
    WHERE NOT contains(ambulance_primary_key, 'NA')
    GROUP BY ALL
), made AS (
    SELECT hospital_name, count(*) AS n, count(DISTINCT primary_key) AS keys,
        count(encntr_id) AS linked, count(DISTINCT encntr_id) AS ids,
        count(DISTINCT [encntr_id]) + count(*) FILTER (match_type = 'unmatched') AS lenient
    FROM ({{link_cascade}})
    GROUP BY ALL
), gates AS (
    SELECT hospital_name, unnest([
        {gate: 'arrival_key_unique', observed: sent.keys, expected: sent.n},
        {gate: 'attendance_key_unique',
            observed: coalesce(claimed.keys, 0), expected: coalesce(claimed.n, 0)},
        {gate: 'rows_conserved', observed: made.n, expected: sent.n},
        {gate: 'attendance_once', observed: ids, expected: linked},
        {gate: 'attendance_once_lenient', observed: lenient, expected: made.n},
        {gate: 'final_key_unique', observed: made.keys, expected: made.n}
    ], recursive := true)
    FROM sent JOIN made USING (hospital_name) LEFT JOIN claimed USING (hospital_name)
)
SELECT *, observed = expected OR (gate LIKE '%lenient' AND observed > expected) AS passed FROM gates
