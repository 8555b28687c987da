SELECT
    dst_ip,
    split_part(uri, '?', 1) AS url_path,
    count(*) AS requests,
    count(DISTINCT src_ip) AS attackers,
    count(*) FILTER (http_method = 'POST') AS posts,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen
FROM (
    SELECT DISTINCT ON (event_id) * FROM audit
    WHERE event_id IS NOT NULL AND is_external AND coalesce(direction, '10') = '10'
    ORDER BY polled_at, arrival_seq
)
LEFT JOIN (SELECT src_ip FROM attacks UNION SELECT src_ip FROM lone_attacks) AS hostile
    USING (src_ip)
WHERE dst_ip IS NOT NULL AND uri IS NOT NULL AND regexp_full_match(status_code, '2[0-9]{2}')
GROUP BY ALL
HAVING count(hostile.src_ip) = count(*)
