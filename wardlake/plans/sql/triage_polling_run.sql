WITH sightings AS (
    SELECT * FROM (
        SELECT *, to_minutes(5 * unnest(range(13))) + time_bucket('5 minutes', event_time) AS tick
        FROM (SELECT * FROM polled_attacks UNION ALL SELECT * FROM loggable)
    )
    WHERE polled_at <= tick AND event_time BETWEEN tick - INTERVAL 1 HOUR AND tick
),
qualified AS (
    SELECT 'attacks' AS table_name, * FROM polled_attacks
    UNION ALL BY NAME
    SELECT 'credentials' AS table_name, * FROM weak_alerts
    UNION ALL BY NAME
    SELECT 'requests' AS table_name, * FROM sightings
    SEMI JOIN (SELECT src_ip, tick FROM sightings WHERE feed = 'alert') USING (src_ip, tick)
    WHERE feed = 'audit'
)
SELECT DISTINCT ON (table_name, event_id) table_name, event_id, arrival_seq, src_ip, event_time
FROM qualified
ORDER BY polled_at, arrival_seq
