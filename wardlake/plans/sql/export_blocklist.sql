SELECT DISTINCT src_ip
FROM attacks
WHERE src_ip IS NOT NULL AND event_time > '2024-01-30' AND event_time < '2024-01-31'
