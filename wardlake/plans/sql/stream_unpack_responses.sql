SELECT
    feed,
    polled_at,
    count(*) AS records,
    count(DISTINCT record ->> if(feed = 'sensor', 'id', '事件ID(eventId)')) AS events
FROM response_records
GROUP BY ALL
