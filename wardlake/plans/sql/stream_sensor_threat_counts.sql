SELECT
    time_bucket('5 minutes', event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS threats
FROM sensor
WHERE event_time IS NOT NULL
GROUP BY ALL
