SELECT
    table_name,
    coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS event_day,
    count(*) AS row_count,
    count(DISTINCT src_ip) AS sources,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM stored_events
GROUP BY ALL
