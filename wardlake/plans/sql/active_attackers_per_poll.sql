SELECT polled_at, src_ip, count(*) AS alerts
FROM attack_alerts
GROUP BY ALL
