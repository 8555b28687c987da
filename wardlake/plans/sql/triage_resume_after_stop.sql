SELECT table_name, event_id, src_ip, stored_time AS event_time, 0 AS added_by
FROM stored_events
WHERE table_name <> 'requests'
UNION ALL
SELECT
    CASE alert_name WHEN '弱口令' THEN 'credentials' ELSE 'attacks' END,
    event_id,
    src_ip,
    event_time,
    CASE WHEN polled_at < '2024-02-01 12:00:00' THEN 1 ELSE 2 END
FROM (SELECT * FROM new_attacks UNION ALL SELECT * FROM new_weak_alerts)
