-- `target` after an import of the `pending` files; of two batches with one key the later wins.
WITH stage AS (
    SELECT * EXCLUDE (row_id, batch, outcome)
    FROM ({{judged_batch}})
    WHERE outcome = 'loaded'
    QUALIFY batch = max(batch) OVER (PARTITION BY primary_key)
)
{{merged_target}}
