WITH polls AS (
    SELECT
        feed,
        time_bucket('5 minutes', polled_at) AS poll_start,
        count(*) AS records,
        count(*) FILTER (event_time < date_trunc('second', polled_at) - INTERVAL 1 HOUR)
            AS late_records,
        count(*) FILTER (event_id IS NULL OR event_time IS NULL OR is_external IS NULL)
            AS unusable_records,
        count(*) FILTER (event_id IS NOT NULL AND delivery_no = 1) AS new_events
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, event_id ORDER BY polled_at) AS delivery_no
        FROM records
    )
    GROUP BY ALL
), due AS (
    SELECT unnest(['alert', 'audit', 'sensor']) AS feed, poll_start, first_poll
    FROM (
        SELECT
            unnest(generate_series(min(poll_start), max(poll_start), INTERVAL 5 MINUTE))
                AS poll_start,
            min(poll_start) AS first_poll
        FROM polls
    )
)
SELECT
    due.feed,
    due.poll_start,
    coalesce(own.records, 0) AS records,
    coalesce(own.late_records, 0) AS late_records,
    coalesce(own.unusable_records, 0) AS unusable_records,
    coalesce(own.new_events, 0) AS new_events,
    date_diff('minute', coalesce(heard.poll_start + INTERVAL 5 MINUTE, first_poll), due.poll_start)
        // 5 AS silent_polls_before
FROM due
LEFT JOIN polls AS own ON own.feed = due.feed AND own.poll_start = due.poll_start
ASOF LEFT JOIN polls AS heard ON heard.feed = due.feed AND heard.poll_start < due.poll_start
