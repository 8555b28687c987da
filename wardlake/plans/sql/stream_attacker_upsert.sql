SELECT
    src_ip,
    count(*) AS attacks,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    first(attack_type ORDER BY event_time DESC, attack_type NULLS LAST)
        FILTER (event_time IS NOT NULL) AS last_type
FROM (
    SELECT src_ip, event_time, attack_type FROM attacks
    UNION ALL
    (
        SELECT DISTINCT ON (event_id) src_ip, event_time, alert_name
        FROM lone_attacks
        ANTI JOIN stored_attacks USING (event_id)
        ORDER BY polled_at, arrival_seq
    )
)
WHERE src_ip IS NOT NULL
GROUP BY src_ip
