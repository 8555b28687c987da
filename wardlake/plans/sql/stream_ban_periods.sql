WITH marked AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time)
            + INTERVAL 24 HOUR AS starts_ban
    FROM (SELECT DISTINCT src_ip, event_time FROM lone_attacks WHERE event_time IS NOT NULL)
)
SELECT src_ip, min(event_time) AS ban_start, max(event_time) + INTERVAL 24 HOUR AS ban_end
FROM (
    SELECT *, count(*) FILTER (starts_ban) OVER (PARTITION BY src_ip ORDER BY event_time) AS ban_no
    FROM marked
)
GROUP BY src_ip, ban_no
