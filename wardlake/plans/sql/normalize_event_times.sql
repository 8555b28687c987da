SELECT
    arrival_seq,
    epoch(event_time - INTERVAL 8 HOUR)::BIGINT AS epoch_seconds,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS local_text,
    strftime(event_time - INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS utc_text
FROM alerts
