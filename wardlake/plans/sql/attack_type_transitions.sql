SELECT
    from_type,
    attack_type AS to_type,
    count(*) AS transitions,
    count(DISTINCT src_ip) AS sources,
    avg(gap) AS mean_gap_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS from_share
FROM (
    SELECT
        *,
        lag(attack_type) OVER in_order AS from_type,
        date_diff('second', lag(event_time) OVER in_order, event_time) AS gap
    FROM attacks
    WHERE (src_ip || dst_ip || attack_type) IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY src_ip, dst_ip ORDER BY event_time, row_id)
)
WHERE from_type IS NOT NULL
GROUP BY from_type, to_type
