SELECT
    feed,
    arrival_seq,
    (earlier // 9999 + 1)::INTEGER AS page_no,
    (earlier % 9999 + 1)::INTEGER AS place_no
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY feed, if(feed = 'alert', polled_at::VARCHAR, src_ip)
            ORDER BY polled_at, arrival_seq
        ) - 1 AS earlier
    FROM records
    WHERE feed <> 'sensor'
)
