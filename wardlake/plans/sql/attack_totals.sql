SELECT
    count(DISTINCT src_ip) AS sources,
    count(DISTINCT src_ip) FILTER (in_window) AS active_sources,
    count(src_ip) FILTER (in_window) AS requests
FROM (
    SELECT src_ip, event_time > '2024-01-30' AND event_time < '2024-01-31' AS in_window
    FROM requests
)
