SELECT
    response_id,
    record_no,
    polled_at,
    record ->> '事件ID(eventId)' AS event_id,
    record ->> '来源IP(srcAddress)' AS src_ip,
    record ->> '目的IP(destAddress)' AS dst_ip,
    record ->> '目的端口(destPort)' AS dst_port,
    event_time,
    record ->> '请求方法(requestMethod)' AS http_method,
    record ->> 'URI(requestUrlQuery)' AS uri,
    try_cast(regexp_extract(record ->> '请求响应码(responseCode)', '^[0-9]{1,9}$') AS INTEGER)
        AS status_code,
    record ->> '请求Body(requestBody)' AS request_body
FROM response_records
WHERE feed = 'audit'
