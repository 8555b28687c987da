SELECT DISTINCT ON (r.event_id)
    r.event_id,
    r.src_ip,
    a.event_id AS attack_id,
    a.attack_type,
    date_diff('second', a.event_time, r.event_time) AS seconds_after
FROM requests AS r
LEFT JOIN attacks AS a
    ON a.src_ip = r.src_ip AND a.event_time BETWEEN r.event_time - INTERVAL 1 HOUR AND r.event_time
ORDER BY a.event_time DESC, a.row_id DESC
