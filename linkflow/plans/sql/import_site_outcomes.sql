WITH {{parsed_files}},
    run AS (SELECT TIMESTAMP '2025-11-10 09:45:00' AS run_time, NULL::VARCHAR AS hospital),
    pending AS (SELECT *, 1 AS batch FROM ({{pending_files}}) WHERE status = 'pending'),
    warehouse AS (FROM ed_attendances), target AS (FROM handover_imports)
SELECT b.hospital_name, count(DISTINCT row_id) AS records, count(*) AS batch_rows,
    count(*) FILTER (b.match_type = 'unmatched') AS unmatched, outcome,
    count(*) FILTER (outcome = 'loaded' AND t.primary_key IS NULL) AS inserted,
    count(t.primary_key) FILTER (outcome = 'loaded') AS updated
FROM ({{judged_batch}}) b LEFT JOIN target t ON b.primary_key = t.primary_key
GROUP BY ALL
