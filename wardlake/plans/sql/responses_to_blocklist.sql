WITH unpacked AS (
    SELECT
        *,
        record ->> '事件ID(eventId)' AS event_id,
        record ->> '事件名称(name)' AS alert_name,
        record ->> '来源IP(srcAddress)' AS src_ip,
        try_cast(string_split(src_ip, '.') AS BIGINT[]) AS g
    FROM response_records
    WHERE feed = 'alert'
),
first_attacks AS (
    SELECT DISTINCT ON (event_id) src_ip, event_time
    FROM unpacked AS a
    WHERE event_id IS NOT NULL
        AND alert_name <> '弱口令'
        AND regexp_full_match(src_ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
        AND list_max(g) <= 255
        AND NOT (g[1] = 10 OR (g[1] = 172 AND g[2] BETWEEN 16 AND 31) OR g[:2] = [192, 168])
        AND NOT EXISTS (
            SELECT 1 FROM unpacked AS w
            WHERE w.alert_name = '弱口令' AND w.event_id = a.event_id AND w.polled_at < a.polled_at
        )
    ORDER BY polled_at, response_id, record_no
)
SELECT src_ip, count(*) AS attacks
FROM first_attacks
WHERE event_time > '2024-02-02' AND event_time < '2024-02-03'
GROUP BY src_ip
