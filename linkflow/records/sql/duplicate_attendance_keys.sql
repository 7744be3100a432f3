SELECT hospital_name, base_key, count(*) AS n, count(DISTINCT encntr_id) AS encounters,
    count(DISTINCT ambulance_id_original) AS spellings,
    row_number() OVER (PARTITION BY hospital_name ORDER BY count(*) DESC, base_key) AS position
FROM ({{extract_references}})
WHERE NOT contains(base_key, 'NA')
GROUP BY hospital_name, base_key
HAVING count(*) > 1
