WITH hourly AS (
    SELECT
        dst_ip,
        date_trunc('hour', event_time) AS hour_start,
        count(*) AS attacks,
        count(DISTINCT src_ip) AS attackers
    FROM attacks
    WHERE dst_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT judged.*, coalesce(sum(earlier.attacks), 0) / 24 AS baseline
FROM hourly AS judged
LEFT JOIN hourly AS earlier
    ON earlier.dst_ip = judged.dst_ip
    AND earlier.hour_start >= judged.hour_start - INTERVAL 24 HOUR
    AND earlier.hour_start < judged.hour_start
WHERE judged.hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOUR
GROUP BY judged.dst_ip, judged.hour_start, judged.attacks, judged.attackers
HAVING judged.attacks >= 10 AND judged.attacks >= 4 * baseline
