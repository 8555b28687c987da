SELECT
    src_ip,
    bool_or(table_name = 'attacks') AS in_attacks,
    bool_or(table_name = 'requests') AS in_requests,
    bool_or(table_name = 'credentials') AS in_credentials
FROM stored_events
WHERE src_ip IS NOT NULL AND event_time > '2024-01-24' AND event_time < '2024-01-31'
GROUP BY src_ip
