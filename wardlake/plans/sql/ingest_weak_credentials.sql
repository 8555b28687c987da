SELECT
    event_id, src_ip, dst_ip, service, username, passwd,
    stored_time AS event_time, 'store' AS origin
FROM logins
UNION ALL
(
    SELECT DISTINCT ON (event_id)
        event_id, src_ip, dst_ip,
        if(feed = 'alert', service, replace(regexp_extract(payload, '^[^:]*'), '账户', '')),
        username, passwd, event_time, feed
    FROM records
    ANTI JOIN stored_credentials USING (event_id)
    WHERE feed <> 'audit' AND kind = '弱口令' AND event_id IS NOT NULL
    ORDER BY feed = 'sensor', polled_at, arrival_seq
)
