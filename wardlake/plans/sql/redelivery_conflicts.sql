SELECT
    event_id,
    count(*) AS deliveries,
    count(DISTINCT [alert_name, src_ip, dst_ip, event_time::VARCHAR]) AS versions,
    list_filter([
        CASE WHEN count(DISTINCT [alert_name]) > 1 THEN 'alert_name' END,
        CASE WHEN count(DISTINCT [src_ip]) > 1 THEN 'src_ip' END,
        CASE WHEN count(DISTINCT [dst_ip]) > 1 THEN 'dst_ip' END,
        CASE WHEN count(DISTINCT [event_time]) > 1 THEN 'event_time' END
    ], lambda field: field IS NOT NULL) AS changed_fields,
    first(alert_name ORDER BY polled_at, arrival_seq) AS first_name,
    last(alert_name ORDER BY polled_at, arrival_seq) AS last_name
FROM alerts
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING versions > 1
