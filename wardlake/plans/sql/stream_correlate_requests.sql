SELECT arrival_seq, event_id, src_ip, dst_ip, event_time, http_method, uri
FROM audit
WHERE coalesce(direction, '10') = '10'
    AND EXISTS (
        SELECT 1 FROM lone_attacks AS a
        WHERE a.src_ip = audit.src_ip AND abs(epoch(a.event_time) - epoch(audit.event_time)) <= 3600
    )
