SELECT
    accepted.event_id,
    accepted.src_ip,
    accepted.dst_ip,
    accepted.stored_time AS event_time,
    accepted.url,
    count(*) AS denied_before
FROM requests AS accepted
JOIN requests AS denied
    ON denied.src_ip = accepted.src_ip
    AND denied.dst_ip = accepted.dst_ip
    AND nullif(regexp_extract(denied.url, '/[^?]*'), '') = regexp_extract(accepted.url, '/[^?]*')
    AND denied.event_time BETWEEN accepted.event_time - INTERVAL 1 HOUR AND accepted.event_time
WHERE accepted.http_method = 'POST'
    AND accepted.status_code BETWEEN 200 AND 303
    AND denied.http_method = 'POST'
    AND denied.status_code IN (401, 403)
GROUP BY ALL
HAVING denied_before >= 5
