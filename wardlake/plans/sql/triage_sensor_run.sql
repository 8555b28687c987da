WITH qualified AS (
    SELECT
        'sensor_attacks' AS table_name,
        * REPLACE (try_cast(event_id AS BIGINT)::VARCHAR AS event_id)
    FROM sensor
    ANTI JOIN coverage ON ip = src_ip
    WHERE regexp_full_match(sensor.event_id, '[0-9]{1,18}') AND category <> '弱口令' AND is_external
    UNION ALL
    SELECT 'credentials', * FROM sensor WHERE event_id IS NOT NULL AND category = '弱口令'
)
SELECT DISTINCT ON (table_name, event_id) table_name, event_id, arrival_seq, src_ip, event_time
FROM qualified
ORDER BY polled_at, arrival_seq
