SELECT
    l.event_id,
    l.src_ip,
    l.dst_ip,
    l.service,
    l.username,
    l.stored_time AS event_time,
    count(*) AS prior_attacks,
    count(*) FILTER (a.dst_ip = l.dst_ip) AS same_target_attacks,
    max(a.event_time) AS last_attack_time
FROM logins AS l
JOIN attacks AS a
    ON a.src_ip = l.src_ip AND a.event_time BETWEEN l.event_time - INTERVAL 24 HOUR AND l.event_time
GROUP BY ALL
