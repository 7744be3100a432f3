-- The linked rows of the `pending` files, each with its row_id, its batch and its site's outcome.
-- `file_records` and `header_names` describe all files.
-- `run` has run_time and hospital (null for all); `warehouse` has the attendances that it sees.
WITH arrivals AS (
    SELECT r.* REPLACE (batch || '/' || hospital_name AS hospital_name), hospital_name AS hospital,
        batch, row_number() OVER (ORDER BY file_name, record_no) AS row_id
    FROM file_records r JOIN pending USING (file_name)
    WHERE hospital_name = coalesce((SELECT hospital FROM run), hospital_name)
), feed AS (
    SELECT w.* REPLACE (batch || '/' || hospital_name AS hospital_name)
    FROM warehouse w JOIN (
        SELECT batch, min(file_date) - 1 AS opens, max(file_date) + 2 AS closes FROM pending GROUP BY ALL
    ) ON check_in_date_time BETWEEN opens AND closes
), attendances AS (
    {{numbered_attendances}}
), rules AS (
    SELECT 1800 AS window_s, false AS one_to_one
), widths AS (
    SELECT batch, count(DISTINCT column_name) AS width
    FROM header_names JOIN pending USING (file_name)
    GROUP BY batch
), linked AS (
    SELECT a.*, encntr_id, match_type, (SELECT run_time FROM run) AS import_datetime,
        count(DISTINCT row_id) OVER (PARTITION BY batch, a.primary_key) AS records_of_key,
        count(*) OVER (PARTITION BY row_id) AS rows_of_record,
        count(encntr_id) OVER (PARTITION BY a.hospital_name, encntr_id) AS rows_of_encounter
    FROM arrivals a JOIN ({{tiered_links}}) USING (row_id)
)
SELECT l.* EXCLUDE (file_name, record_no, hospital, records_of_key, rows_of_record, rows_of_encounter)
    REPLACE (hospital AS hospital_name),
    CASE WHEN ({{attendances_yesterday}}) < 175 THEN 'stale_feed'
        WHEN width <> 34 THEN 'wrong_width'
        WHEN max(records_of_key) OVER site > 1 THEN 'repeated_key'
        WHEN max(rows_of_record) OVER site > 1 THEN 'row_count'
        WHEN max(rows_of_encounter) OVER site > 1 THEN 'shared_attendance'
        ELSE 'loaded' END AS outcome
FROM linked l JOIN widths USING (batch)
WINDOW site AS (PARTITION BY l.hospital_name)
