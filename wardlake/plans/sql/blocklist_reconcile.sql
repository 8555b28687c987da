WITH wanted AS (
    SELECT DISTINCT ip
    FROM attacks
    JOIN valid_addresses ON ip = src_ip
    ANTI JOIN coverage USING (ip)
    WHERE is_external AND event_time > '2024-01-30' AND event_time < '2024-01-31'
)
SELECT
    ip,
    CASE WHEN wanted.ip IS NULL THEN 'remove' WHEN banlist.ip IS NULL THEN 'add' ELSE 'keep' END
        AS verdict,
    CASE
        WHEN verdict <> 'remove' THEN NULL
        WHEN is_external IS NULL THEN 'invalid'
        WHEN NOT is_external THEN 'private'
        WHEN banlist.ip IN (SELECT ip FROM coverage) THEN 'allowlisted'
        ELSE 'inactive'
    END AS reason
FROM wanted
FULL JOIN banlist USING (ip)
LEFT JOIN valid_addresses USING (ip)
