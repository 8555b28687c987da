SELECT
    event_id,
    polled_at,
    src_ip,
    concat(
        dst_ip, ' - [', time_text, '] "', http_method, ' ', uri, ' HTTP/1.1" ', status_code, ' ',
        if(http_method = 'POST', concat('- ', stripped_body, ' '), '')
    ) AS log_line
FROM new_requests
