-- The candidate pairs of the whole backlog.
WITH arrivals AS ({{clean_arrivals}}), attendances AS ({{clean_attendances}})
FROM ({{candidate_pairs}})
