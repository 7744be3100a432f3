-- The ambulance attendances among the rows of `feed`, with what their identifier names.
SELECT *, ambulance_call_identifier AS ambulance_id_original,
    nullif(regexp_extract(ambulance_call_identifier, '\d{4,8}'), '') AS cleaned_call_id,
    -- Unicode upper-cases ß to SS, which DuckDB does not.
    upper(replace(regexp_replace(ambulance_call_identifier, '\d{4,8}', ''), 'ß', 'SS')) AS without_call,
    regexp_replace(without_call, '[A-Z]+\d{2,3}', '') AS without_both,
    coalesce(
        'A' || nullif(regexp_extract(without_both, '\d{2,3}'), ''),
        nullif(regexp_extract(without_call, '[A-Z]+\d{2,3}'), '')
    ) AS cleaned_vehicle_id,
    coalesce(cleaned_call_id, 'NA') || ' - ' || coalesce(cleaned_vehicle_id, 'NA') AS base_key
FROM feed
WHERE arrival_mode_mnemonic = 'Ambulance' OR coalesce(
    ambulance_call_identifier, conveying_ambulance_trust, conveying_ambulance_trust_code
) IS NOT NULL
