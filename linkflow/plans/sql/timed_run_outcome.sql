-- The log entry of a `run` on `target` that sees only what had arrived by its run time.
WITH {{visible_inputs}}, judged AS (
    {{judged_batch}}
), figures AS (
    SELECT run_time, ({{attendances_yesterday}}) AS attendances,
        (SELECT count(*) FROM pending) AS pending_files,
        (SELECT count(DISTINCT column_name) FROM header_names JOIN pending USING (file_name)) AS width,
        (SELECT count(*) FROM judged ANTI JOIN target USING (primary_key) WHERE outcome = 'loaded')
            AS inserted,
        (SELECT count(*) FROM judged SEMI JOIN target USING (primary_key) WHERE outcome = 'loaded')
            AS updated
    FROM run
)
SELECT run_time,
    CASE WHEN attendances < 175 THEN 'stale_feed'
        WHEN pending_files = 0 THEN 'no_new_files'
        WHEN width <> 34 THEN 'wrong_width'
        ELSE coalesce((SELECT any_value(outcome) FROM judged), 'loaded') END AS outcome,
    attendances, pending_files, inserted, updated,
    (SELECT count(*) FROM target) + inserted AS target_rows
FROM figures
