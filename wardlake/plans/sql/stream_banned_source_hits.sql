SELECT
    src_ip,
    date_trunc('hour', event_time) AS hour_start,
    count(DISTINCT event_id) AS requests,
    count(DISTINCT event_id) FILTER (regexp_full_match(status_code, '2[0-9][0-9]')) AS answered
FROM audit
SEMI JOIN banlist ON ip = src_ip
WHERE is_external IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
