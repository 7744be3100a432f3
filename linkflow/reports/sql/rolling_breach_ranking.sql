WITH daily AS (
    SELECT hospital_name, date_at_hospital, count(*) AS n, count(*) FILTER (wait_mins > 45) AS long
    FROM ({{handover_waits}})
    WHERE wait_mins IS NOT NULL
    GROUP BY ALL
), aged AS (
    SELECT hospital_name, d.date_at_hospital, d.date_at_hospital - e.date_at_hospital AS age, e.n, e.long
    FROM daily d JOIN daily e USING (hospital_name)
    WHERE age BETWEEN 0 AND 13
), shares AS (
    SELECT hospital_name, date_at_hospital, (sum(n) FILTER (age < 7))::BIGINT AS timed_7d,
        (sum(long) FILTER (age < 7))::BIGINT AS over_45_7d, over_45_7d / timed_7d AS breach_share,
        sum(long) FILTER (age >= 7) / sum(n) FILTER (age >= 7) AS previous_share
    FROM aged
    GROUP BY hospital_name, date_at_hospital
)
SELECT *, rank() OVER (PARTITION BY date_at_hospital ORDER BY breach_share DESC) AS position FROM shares
