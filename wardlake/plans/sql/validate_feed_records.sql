SELECT
    feed,
    arrival_seq,
    event_id,
    list_filter([
        CASE
            WHEN event_id IS NULL
                OR (feed = 'sensor' AND NOT regexp_full_match(event_id, '[0-9]{1,18}'))
            THEN 'bad_id'
        END,
        CASE WHEN kind IS NULL THEN 'no_kind' END,
        CASE WHEN records.is_external IS NULL THEN 'bad_source' END,
        CASE WHEN target.ip IS NULL THEN 'bad_target' END,
        CASE WHEN event_time IS NULL THEN 'bad_time' END,
        CASE WHEN feed = 'audit' AND (dst_port IS NULL OR uri IS NULL) THEN 'no_url' END,
        CASE
            WHEN feed = 'audit' AND NOT regexp_full_match(coalesce(status_code, ''), '[0-9]{1,9}')
            THEN 'bad_status'
        END
    ], lambda defect: defect IS NOT NULL) AS defects
FROM records
LEFT JOIN valid_addresses AS target ON target.ip = dst_ip
WHERE len(defects) > 0
