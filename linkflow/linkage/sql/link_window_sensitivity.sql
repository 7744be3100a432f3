WITH arrivals AS ({{clean_arrivals}}), attendances AS ({{clean_attendances}}), trials AS (
    (WITH rules AS (SELECT 300 AS window_s, false AS one_to_one)
        SELECT 300 AS window_s, * FROM ({{tiered_links}}))
    UNION ALL
    (WITH rules AS (SELECT 900 AS window_s, false AS one_to_one)
        SELECT 900 AS window_s, * FROM ({{tiered_links}}))
    UNION ALL
    (WITH rules AS (SELECT 1800 AS window_s, false AS one_to_one)
        SELECT 1800 AS window_s, * FROM ({{tiered_links}}))
    UNION ALL
    (WITH rules AS (SELECT 3600 AS window_s, false AS one_to_one)
        SELECT 3600 AS window_s, * FROM ({{tiered_links}}))
), usual AS (
    SELECT DISTINCT row_id, encntr_id FROM trials WHERE window_s = 1800
)
SELECT window_s, match_type, count(*) AS link_rows, count(DISTINCT t.row_id) AS arrivals,
    count(*) - count(u.row_id) AS changed
FROM trials t LEFT JOIN usual u ON t.row_id = u.row_id AND t.encntr_id IS NOT DISTINCT FROM u.encntr_id
GROUP BY ALL
