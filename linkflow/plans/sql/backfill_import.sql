WITH stage AS ({{linked_backlog}}), target AS (FROM handover_imports)
{{merged_target}}
