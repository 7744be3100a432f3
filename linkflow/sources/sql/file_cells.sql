-- Every cell of the files with an accepted header. The header is record 0.
WITH body AS (
    SELECT file_name, line_no, line,
        coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
            PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)::BIGINT & 1 = 1 AS continues
    FROM ({{file_lines}}) JOIN ({{locate_headers}}) USING (file_name)
    WHERE line_no >= header_line
), numbered AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS record_no
    FROM body
    WHERE continues OR line NOT IN ('', chr(13))
), split AS (
    SELECT file_name, record_no::INT AS record_no, regexp_extract_all(
        regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') || ',',
        '("(?:[^"]|"")*"|[^,]*),', 1
    ) AS cells
    FROM numbered
    GROUP BY ALL
)
SELECT file_name, record_no, position::INT AS position,
    trim(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ' ' || chr(9))
        AS cell
FROM (SELECT *, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell FROM split)
