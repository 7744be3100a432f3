-- The text rows of `records` typed, with their key and full timestamps after any other columns.
WITH dated AS (
    SELECT * EXCLUDE (
            date_of_call, date_at_hospital, extract_from_date, extract_to_date, extract_run_date
        ),
        COLUMNS('^date_') || ' 0:00', COLUMNS('^extract_')
    FROM records
), four_digit_years AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(date|extract)_')),
        regexp_replace(COLUMNS('^(date|extract)_'), '^(\d+/\d+/)(\d\d) ', '\120\2 ')
    FROM dated
), typed AS (
    SELECT COLUMNS(lambda c: NOT regexp_matches(c,
            '^(date|extract|time|a2h)_|mins$|_breach$|_count$|callsign')),
        -- Unicode upper-cases ß to SS, which DuckDB does not.
        upper(replace(vehicle_callsign, 'ß', 'SS')) AS vehicle_callsign,
        CASE WHEN NOT contains(COLUMNS('^(date|extract)_'), '0000')
            AND regexp_full_match(COLUMNS('^(date|extract)_'),
                '\d\d?(/\d\d?/|-\d\d?-|\.\d\d?\.|-[A-Za-z]{3}-)\d{4} ([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime(COLUMNS('^(date|extract)_'),
                ['%d/%m/%Y %H:%M', '%d-%m-%Y %H:%M', '%d.%m.%Y %H:%M', '%d-%b-%Y %H:%M']) END,
        CASE WHEN regexp_full_match(COLUMNS('^time_'), '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN epoch(TRY_CAST(COLUMNS('^time_') AS TIME))::INT END,
        CASE WHEN regexp_full_match(COLUMNS('mins$'), '-?\d+(\.\d+)?')
            THEN TRY_CAST(COLUMNS('mins$') AS DOUBLE) END,
        CASE WHEN regexp_full_match(COLUMNS('^a2h_|_breach$|_count$'), '-?\d{1,9}')
            THEN TRY_CAST(COLUMNS('^a2h_|_breach$|_count$') AS INT) END
    FROM four_digit_years
)
SELECT * EXCLUDE ({{extract_columns}}),
    coalesce(call_number, 'NA') || ' - ' || coalesce(vehicle_callsign, 'NA') AS primary_key,
    {{extract_columns}},
    date_at_hospital + to_seconds(time_at_hospital) AS date_time_at_hospital,
    date_at_hospital + (time_hospital_notified < time_at_hospital)::INT
        + to_seconds(time_hospital_notified) AS date_time_hospital_notified,
    date_at_hospital + (time_of_handover < time_at_hospital)::INT
        + to_seconds(time_of_handover) AS date_time_of_handover,
    date_at_hospital + (time_vehicle_clear < time_at_hospital)::INT
        + to_seconds(time_vehicle_clear) AS date_time_vehicle_clear
FROM (
    SELECT * REPLACE (date_of_call::DATE AS date_of_call, date_at_hospital::DATE AS date_at_hospital)
    FROM typed
)
