SELECT
    response_id,
    record_no,
    polled_at,
    record ->> 'id' AS event_id,
    record ->> 'sip' AS src_ip,
    record ->> 'dip' AS dst_ip,
    event_time,
    record ->> 'type' AS category,
    record ->> 'signame' AS signature,
    record ->> 'payload' AS payload,
    record ->> 'loginuser' AS username,
    record ->> 'message' AS passwd
FROM response_records
WHERE feed = 'sensor'
