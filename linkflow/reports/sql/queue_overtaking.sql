WITH spells AS (
    SELECT primary_key, hospital_name, wait_mins, date_time_at_hospital AS came,
        date_time_of_handover AS went,
        nullif(regexp_extract(call_category_gov_standard, '^Category ([1-5])$', 1), '') AS category
    FROM ({{handover_waits}})
    WHERE wait_mins >= 0
), passings AS (
    SELECT slow.primary_key AS passed, fast.primary_key AS passing,
        fast.category > slow.category AS less_urgent
    FROM spells slow JOIN spells fast
        ON fast.hospital_name = slow.hospital_name AND fast.came > slow.came AND fast.went < slow.went
)
SELECT primary_key, hospital_name, wait_mins,
    (SELECT count(*) FROM passings WHERE passed = primary_key) AS overtaken_by,
    (SELECT count(*) FROM passings WHERE passing = primary_key) AS overtook,
    (SELECT count(*) FROM passings WHERE passed = primary_key AND less_urgent) AS overtaken_by_less_urgent
FROM spells
