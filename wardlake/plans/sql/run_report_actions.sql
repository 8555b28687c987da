SELECT 1 AS report_no, 'blocklist' AS report, 0 AS window_hours, count(DISTINCT src_ip) AS entries
FROM attacks
UNION ALL
SELECT 2, 'geo', 24, count(DISTINCT src_ip)
FROM attacks
WHERE event_time > '2024-01-30' AND event_time < '2024-01-31'
UNION ALL
SELECT 3, 'access_logs', 24, count(src_ip)
FROM requests
WHERE event_time > '2024-01-30' AND event_time < '2024-01-31'
UNION ALL
SELECT 4, 'credentials', 168, count(*)
FROM logins
WHERE event_time > '2024-01-24' AND event_time < '2024-01-31'
UNION ALL
SELECT 5, 'blocklist', 168, count(DISTINCT src_ip)
FROM attacks
WHERE event_time > '2024-01-24' AND event_time < '2024-01-31'
