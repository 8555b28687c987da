SELECT
    src_ip,
    count(DISTINCT event_id) FILTER (feed = 'alert') AS alert_events,
    count(DISTINCT event_id) FILTER (feed = 'sensor') AS sensor_events,
    if(min(feed) = max(feed), min(feed), 'both') AS seen_by,
    date_diff(
        'second', min(event_time) FILTER (feed = 'sensor'), min(event_time) FILTER (feed = 'alert')
    ) AS sensor_lead_seconds
FROM records
WHERE feed <> 'audit'
    AND event_id IS NOT NULL
    AND event_time IS NOT NULL
    AND is_external
    AND kind <> '弱口令'
GROUP BY src_ip
