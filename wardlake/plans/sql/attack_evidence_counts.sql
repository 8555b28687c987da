SELECT
    a.event_id,
    a.src_ip,
    count(*) FILTER (r.event_time < a.event_time) AS requests_before,
    count(*) FILTER (r.event_time >= a.event_time) AS requests_after,
    count(*) FILTER (r.event_time >= a.event_time AND r.status_code BETWEEN 200 AND 299)
        AS answered_after
FROM attacks AS a
LEFT JOIN requests AS r
    ON r.src_ip = a.src_ip
    AND r.event_time BETWEEN a.event_time - INTERVAL 1 HOUR AND a.event_time + INTERVAL 1 HOUR
GROUP BY ALL
