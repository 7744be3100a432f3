-- `target` after a `run` that sees only what had arrived by its run time.
WITH {{visible_inputs}}
FROM ({{target_after_run}})
