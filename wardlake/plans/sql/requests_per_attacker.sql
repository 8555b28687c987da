SELECT
    src_ip,
    count(*) FILTER (event_time > '2024-01-30' AND event_time < '2024-01-31') AS requests
FROM requests
WHERE src_ip IS NOT NULL
GROUP BY src_ip
