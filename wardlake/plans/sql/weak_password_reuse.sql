SELECT
    * EXCLUDE (current_password),
    count(*) OVER (PARTITION BY current_password) AS sharing_accounts,
    count(DISTINCT dst_ip) OVER (PARTITION BY current_password) AS sharing_hosts
FROM (
    SELECT
        dst_ip,
        service,
        username,
        count(*) AS findings,
        count(DISTINCT passwd) AS passwords,
        arg_max(passwd, row_id) AS current_password
    FROM logins
    WHERE (dst_ip || service || username || passwd) IS NOT NULL
    GROUP BY ALL
)
