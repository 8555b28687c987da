SELECT DISTINCT ON (event_id)
    event_id, arrival_seq, polled_at, alert_name, src_ip, dst_ip, event_time
FROM alerts
WHERE event_id IS NOT NULL AND event_time >= polled_at - INTERVAL 1 HOUR
ORDER BY polled_at, arrival_seq
