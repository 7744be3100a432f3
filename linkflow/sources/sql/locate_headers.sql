WITH marked AS (
    SELECT file_name, CASE WHEN line_no <= 100 AND regexp_matches(line,
        '^[ \t"]*HOSPITAL_NAME[ \t"]*,[ \t"]*CLINIC_ATTENDED[ \t"]*,[ \t"]*CALL_NUMBER[ \t"]*(,|\r?$)'
    ) THEN line_no END AS found
    FROM ({{file_lines}})
)
SELECT file_name, count(found)::INT AS header_count,
    CASE count(found) WHEN 0 THEN 'no_header' WHEN 1 THEN 'ok' ELSE 'many_headers' END AS status,
    CASE count(found) WHEN 1 THEN min(found)::INT END AS header_line
FROM marked
GROUP BY file_name
