SELECT
    dst_ip,
    count(*) FILTER (table_name = 'attacks') AS attacks,
    count(DISTINCT src_ip) FILTER (table_name = 'attacks') AS attackers,
    count(*) FILTER (table_name = 'requests') AS requests,
    count(*) FILTER (status_code BETWEEN 200 AND 299) AS answered,
    count(DISTINCT [service, username]) FILTER ((service || username) IS NOT NULL) AS weak_accounts,
    count(*) FILTER (table_name = 'credentials' AND src_ip IN (SELECT src_ip FROM stored_attacks))
        AS attacker_logins
FROM stored_events
WHERE dst_ip IS NOT NULL
GROUP BY dst_ip
