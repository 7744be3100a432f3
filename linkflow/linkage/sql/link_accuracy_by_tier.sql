WITH verdicts AS (
    FROM link_reviews
    WHERE is_match IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_id, encntr_id ORDER BY reviewed_on DESC, review_id DESC
    ) = 1
), made AS (
    SELECT DISTINCT row_id, encntr_id, match_type FROM ({{link_cascade}})
), overlooked AS (
    SELECT row_id FROM verdicts ANTI JOIN made USING (row_id, encntr_id) WHERE is_match
)
SELECT match_type, count(*) AS links,
    count(*) FILTER (is_match) AS confirmed, count(*) FILTER (NOT is_match) AS refuted,
    confirmed / nullif(confirmed + refuted, 0) AS confirmed_share,
    count(DISTINCT row_id) FILTER (row_id IN (FROM overlooked)) AS missed
FROM made LEFT JOIN verdicts USING (row_id, encntr_id)
GROUP BY match_type
