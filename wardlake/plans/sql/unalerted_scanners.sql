SELECT
    src_ip,
    count(*) AS requests,
    count(*) FILTER (status_code = '404') AS not_found,
    count(DISTINCT regexp_extract(uri, '^[^?]*')) FILTER (status_code = '404') AS missing_paths
FROM (
    SELECT DISTINCT ON (event_id) *
    FROM audit
    WHERE event_id IS NOT NULL AND is_external AND coalesce(direction, '10') = '10'
    ORDER BY polled_at, arrival_seq
)
ANTI JOIN alert_feed USING (src_ip)
ANTI JOIN sensor_feed USING (src_ip)
ANTI JOIN coverage ON ip = src_ip
GROUP BY src_ip
HAVING missing_paths >= 3
