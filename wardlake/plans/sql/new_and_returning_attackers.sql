WITH days AS (
    SELECT src_ip, event_time::DATE AS event_date, count(*) AS attacks
    FROM attacks
    WHERE src_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        event_date = min(event_date) OVER (PARTITION BY src_ip) AS is_new,
        (src_ip, event_date - 1) IN (SELECT src_ip, event_date FROM days) AS continues
    FROM days
)
SELECT
    event_date,
    sum(attacks)::BIGINT AS attacks,
    count(*) AS attackers,
    count(*) FILTER (is_new) AS new_attackers,
    count(*) FILTER (continues) AS continuing_attackers,
    count(*) FILTER (NOT is_new AND NOT continues) AS returning_attackers,
    sum(if(continues, judged.attacks, 0))::BIGINT AS blockable_attacks
FROM judged
GROUP BY event_date
