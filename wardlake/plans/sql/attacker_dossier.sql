SELECT
    src_ip,
    count(*) AS attacks,
    count(DISTINCT dst_ip) AS targets,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    (
        SELECT attack_type FROM attacks AS own
        WHERE own.src_ip = a.src_ip AND attack_type IS NOT NULL
        GROUP BY attack_type
        ORDER BY count(*) DESC, attack_type
        LIMIT 1
    ) AS top_type,
    coalesce(first(geo_address ORDER BY row_id), '') AS geo_address,
    (SELECT count(*) FROM requests AS r WHERE r.src_ip = a.src_ip) AS requests,
    (SELECT count(*) FROM requests AS r WHERE r.src_ip = a.src_ip AND r.status_code // 100 = 2)
        AS answered,
    (SELECT count(*) FROM logins WHERE logins.src_ip = a.src_ip) AS weak_logins,
    src_ip IN (SELECT ip FROM banlist) AS is_banned
FROM attacks AS a
WHERE src_ip IS NOT NULL
GROUP BY src_ip
