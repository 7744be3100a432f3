WITH target AS (FROM handover_imports), stage AS (FROM handover_stage)
{{merged_target}}
