SELECT
    src_ip,
    min(event_time) AS first_request,
    first_alert,
    date_diff('second', min(event_time), first_alert) AS delay_seconds,
    count(*) FILTER (event_time < first_alert) AS requests,
    count(*) FILTER (event_time < first_alert AND status_code BETWEEN 200 AND 299) AS answered
FROM requests
JOIN (SELECT src_ip, min(event_time) AS first_alert FROM attacks GROUP BY ALL) USING (src_ip)
WHERE event_time IS NOT NULL AND first_alert IS NOT NULL
GROUP BY src_ip, first_alert
