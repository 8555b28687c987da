SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end, src_ip, max(event_time) AS last_seen
FROM (
    SELECT
        *, time_bucket('5 minutes', event_time) - to_minutes(5 * unnest(range(12))) AS window_start
    FROM lone_attacks
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
