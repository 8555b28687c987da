SELECT
    src_ip,
    row_number() OVER (PARTITION BY src_ip ORDER BY row_id) AS line_no,
    event_id,
    concat(
        dst_ip, ' - [', strftime(event_time, '%Y-%m-%d %H:%M:%S'), '] "', http_method, ' ', url,
        ' HTTP/1.1" ', status_code, ' - ', request_body, ' '
    ) AS log_line
FROM requests
WHERE src_ip IS NOT NULL
