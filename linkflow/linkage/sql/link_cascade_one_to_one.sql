WITH arrivals AS ({{clean_arrivals}}), attendances AS ({{clean_attendances}}),
    rules AS (SELECT 1800 AS window_s, true AS one_to_one)
FROM ({{tiered_links}})
