WITH buckets AS (
    SELECT hospital_name, (floor(lag_us / 300e6) * 5)::INT AS lag_from_mins, count(*) AS pairs
    FROM ({{backlog_pairs}})
    WHERE primary_key = ambulance_primary_key AND NOT contains(primary_key, 'NA')
    GROUP BY ALL
)
SELECT *, sum(pairs) OVER (PARTITION BY hospital_name ORDER BY lag_from_mins)
    / sum(pairs) OVER (PARTITION BY hospital_name) AS cumulative_share
FROM buckets
