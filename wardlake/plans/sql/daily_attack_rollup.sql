SELECT
    ['day_type', 'day', 'type', 'total'][grouping(day_text, type_text) + 1] AS grain,
    coalesce(day_text, '*') AS event_day,
    coalesce(type_text, '*') AS attack_type,
    count(*) AS attacks,
    count(DISTINCT src_ip) AS attackers,
    count(DISTINCT dst_ip) AS targets
FROM (
    SELECT
        *,
        coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS day_text,
        coalesce(attack_type, '') AS type_text
    FROM attacks
)
GROUP BY CUBE (day_text, type_text)
HAVING count(*) > 0
