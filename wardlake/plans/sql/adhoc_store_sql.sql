SELECT
    attack_type,
    count(*) AS attacks,
    count(DISTINCT src_ip) AS sources,
    count(DISTINCT src_ip) FILTER (src_ip IN (SELECT src_ip FROM requests WHERE status_code = 200))
        AS answered_sources,
    count(DISTINCT src_ip) FILTER (src_ip IN (SELECT src_ip FROM logins)) AS login_sources
FROM attacks
WHERE src_ip IS NOT NULL AND event_time >= '2024-01-24'
GROUP BY attack_type
