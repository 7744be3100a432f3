WITH sorted AS (
    SELECT hospital_name, call_category_gov_standard, count(*) AS timed,
        list(wait_mins ORDER BY wait_mins) AS waits
    FROM ({{handover_waits}})
    WHERE wait_mins IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(timed * 50 + 99) // 100] AS p50_mins,
    waits[(timed * 90 + 99) // 100] AS p90_mins, waits[(timed * 95 + 99) // 100] AS p95_mins
FROM sorted
