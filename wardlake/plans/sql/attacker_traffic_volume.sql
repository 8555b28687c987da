SELECT active.src_ip, count(DISTINCT audit.event_id) AS records
FROM (
    SELECT DISTINCT src_ip FROM polled_attacks
    WHERE event_time BETWEEN '2024-02-02' AND '2024-02-03'
) AS active
LEFT JOIN audit
    ON audit.src_ip = active.src_ip
    AND event_time BETWEEN '2024-02-02' AND '2024-02-03'
    AND coalesce(direction, '10') = '10'
GROUP BY ALL
