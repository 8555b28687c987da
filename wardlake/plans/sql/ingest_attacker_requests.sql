SELECT
    event_id, src_ip, dst_ip, status_code, http_method, url, request_body,
    stored_time AS event_time, false AS is_new
FROM requests
UNION ALL
SELECT
    event_id, src_ip, dst_ip,
    CASE WHEN regexp_full_match(status_code, '[0-9]{1,9}') THEN status_code::INTEGER END,
    http_method,
    dst_ip || ':' || dst_port || uri,
    if(http_method = 'POST', coalesce(stripped_body, ''), ''),
    event_time, true
FROM new_requests
