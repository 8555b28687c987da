SELECT event_id, dst_ip, stored_time AS event_time, http_method, url, status_code, request_body
FROM requests
WHERE src_ip = '203.0.113.77'
    AND requests.event_time > '2024-01-30'
    AND requests.event_time < '2024-01-31'
