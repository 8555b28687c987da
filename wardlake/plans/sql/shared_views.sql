-- The typed views that the other statements in this folder build on. Times are UTC.
WITH list_entries AS (
    SELECT DISTINCT
        list_name,
        regexp_replace(line_text, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS entry
    FROM (
        SELECT 'allow' AS list_name, line_text FROM allowlist_lines
        UNION ALL
        SELECT 'ban', line_text FROM banlist_lines
    )
    WHERE entry <> ''
),
deliveries AS (
    SELECT 'alert' AS feed, alert_name AS kind, * FROM alert_feed
    UNION ALL BY NAME
    SELECT 'audit' AS feed, http_method AS kind, * FROM http_audit
    UNION ALL BY NAME
    SELECT 'sensor' AS feed, category AS kind, * FROM sensor_feed
),
address_groups AS (
    SELECT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS g
    FROM (
        SELECT unnest([src_ip, dst_ip]) AS ip FROM deliveries
        UNION SELECT unnest([src_ip, dst_ip]) FROM stored_attacks
        UNION SELECT unnest([src_ip, dst_ip]) FROM stored_requests
        UNION SELECT unnest([src_ip, dst_ip]) FROM stored_credentials
        UNION SELECT split_part(entry, '/', 1) FROM list_entries
    )
    WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
),
valid_addresses AS (
    SELECT
        ip,
        ((g[1] * 256 + g[2]) * 256 + g[3]) * 256 + g[4] AS number,
        NOT (g[1] = 10 OR (g[1] = 172 AND g[2] BETWEEN 16 AND 31) OR (g[1] = 192 AND g[2] = 168))
            AS is_external
    FROM address_groups
    WHERE list_max(g) <= 255
),
records AS (
    SELECT
        deliveries.* EXCLUDE (polled_at, event_time),
        make_timestamp(epoch_us(polled_at)) AS polled_at,
        event_time AS time_text,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
                AND time_text NOT LIKE '0000%'
            THEN try_strptime(replace(time_text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS event_time,
        source.is_external
    FROM deliveries
    LEFT JOIN valid_addresses AS source ON source.ip = src_ip
),
alerts AS (SELECT * FROM records WHERE feed = 'alert'),
audit AS (SELECT * FROM records WHERE feed = 'audit'),
sensor AS (SELECT * FROM records WHERE feed = 'sensor'),
stored_events AS (
    SELECT
        * EXCLUDE (event_time),
        make_timestamp(epoch_us(event_time)) AS stored_time,
        date_trunc('second', stored_time) AS event_time
    FROM (
        SELECT 'attacks' AS table_name, * FROM stored_attacks
        UNION ALL BY NAME
        SELECT 'requests' AS table_name, * FROM stored_requests
        UNION ALL BY NAME
        SELECT 'credentials' AS table_name, * FROM stored_credentials
    )
),
attacks AS (SELECT * FROM stored_events WHERE table_name = 'attacks'),
requests AS (SELECT * FROM stored_events WHERE table_name = 'requests'),
logins AS (SELECT * FROM stored_events WHERE table_name = 'credentials'),
weak_alerts AS (SELECT * FROM alerts WHERE event_id IS NOT NULL AND alert_name = '弱口令'),
-- Attacks with each record judged alone, then without ids that a poll or the store knew as weak.
lone_attacks AS (
    SELECT * FROM alerts WHERE event_id IS NOT NULL AND alert_name <> '弱口令' AND is_external
),
polled_attacks AS (
    SELECT * FROM lone_attacks AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM weak_alerts AS w WHERE w.event_id = a.event_id AND w.polled_at < a.polled_at
    )
),
attack_alerts AS (SELECT * FROM polled_attacks ANTI JOIN stored_credentials USING (event_id)),
loggable AS (
    SELECT * FROM audit
    WHERE event_id IS NOT NULL
        AND coalesce(direction, '10') = '10'
        AND http_method IN ('GET', 'HEAD', 'POST')
),
new_attacks AS (
    SELECT DISTINCT ON (event_id) * FROM attack_alerts
    ANTI JOIN stored_attacks USING (event_id)
    ORDER BY polled_at, arrival_seq
),
new_weak_alerts AS (
    SELECT DISTINCT ON (event_id) * FROM weak_alerts
    ANTI JOIN stored_credentials USING (event_id)
    ORDER BY polled_at, arrival_seq
),
new_requests AS (
    SELECT DISTINCT ON (event_id)
        *,
        regexp_replace(request_body, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS stripped_body
    FROM loggable
    SEMI JOIN attack_alerts USING (src_ip)
    ANTI JOIN stored_requests USING (event_id)
    ORDER BY polled_at, arrival_seq
),
banlist AS (SELECT entry AS ip FROM list_entries WHERE list_name = 'ban'),
allowlist AS (
    SELECT entry, prefix_len, number AS first_number, number + size - 1 AS last_number
    FROM (
        SELECT
            entry,
            coalesce(try_cast(split_part(entry, '/', 2) AS INTEGER), 32) AS prefix_len,
            try_cast(2 ** (32 - prefix_len) AS BIGINT) AS size
        FROM list_entries
        WHERE list_name = 'allow' AND regexp_full_match(entry, '[0-9.]+(/[0-9]{1,2})?')
    )
    JOIN valid_addresses ON ip = split_part(entry, '/', 1)
    WHERE prefix_len <= 32 AND number % size = 0
),
coverage AS (
    SELECT ip, entry, prefix_len
    FROM valid_addresses
    JOIN allowlist ON number BETWEEN first_number AND last_number
),
envelopes AS (
    SELECT
        *,
        CASE WHEN json_valid(response_body) THEN response_body END AS body,
        json_extract(body, CASE feed WHEN 'sensor' THEN '$.list' ELSE '$.data.data' END) AS items,
        CASE
            WHEN feed NOT IN ('alert', 'audit', 'sensor') THEN 'unknown_feed'
            WHEN coalesce(response_body, '') = '' THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN CASE feed
                WHEN 'sensor'
                THEN json_type(body, '$.desc') = 'VARCHAR'
                    AND contains(body ->> '$.desc', 'update success')
                ELSE json_type(body, '$.code') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND try_cast(body ->> '$.code' AS DOUBLE) = 0
            END IS NOT TRUE THEN 'refused'
            WHEN json_type(items) IS DISTINCT FROM 'ARRAY'
                OR NOT list_has_all(['OBJECT'], json_type(items, '$[*]')) THEN 'no_list'
        END AS reason
    FROM (SELECT DISTINCT * FROM feed_responses)
),
response_records AS (
    SELECT
        * EXCLUDE (polled_at),
        make_timestamp(epoch_us(polled_at)) AS polled_at,
        record ->> (CASE feed
            WHEN 'sensor' THEN 'happentime' ELSE '采集器接收时间(collectorReceiptTime)'
        END) AS time_text,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?')
                AND time_text NOT LIKE '0000%'
            THEN try_strptime(replace(time_text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS event_time
    FROM (
        SELECT
            feed,
            response_id,
            polled_at,
            generate_subscripts(json_extract(items, '$[*]'), 1)::INTEGER AS record_no,
            unnest(json_extract(items, '$[*]')) AS record
        FROM envelopes
        WHERE reason IS NULL
    )
)
