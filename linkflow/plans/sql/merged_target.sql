-- `target` after `stage` was merged into it.
FROM target ANTI JOIN stage USING (primary_key) UNION ALL BY NAME FROM stage
