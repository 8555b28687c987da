SELECT
    table_name, event_id, row_id, src_ip, stored_time AS event_time,
    if(stored_time < '2024-01-24' AND active.src_ip IS NULL, 'archive', 'live') AS kept_in
FROM stored_events
LEFT JOIN (SELECT DISTINCT src_ip FROM attacks WHERE event_time >= '2024-01-24') AS active
    USING (src_ip)
