WITH judged AS (
    SELECT
        table_name,
        row_id,
        unnest([
            if(src_ip IN (SELECT ip FROM valid_addresses), NULL, 'bad_source'),
            if(
                table_name <> 'credentials'
                    AND src_ip IN (SELECT ip FROM valid_addresses WHERE NOT is_external),
                'inside_source',
                NULL
            ),
            if(dst_ip IN (SELECT ip FROM valid_addresses), NULL, 'bad_target'),
            if(stored_time IS NULL, 'no_time', NULL),
            if(stored_time > TIMESTAMP '2024-01-31', 'future_time', NULL),
            if(count(*) OVER (PARTITION BY table_name, event_id) > 1, 'repeated_event_id', NULL),
            if(count(*) OVER (PARTITION BY table_name, row_id) > 1, 'repeated_row_id', NULL),
            if(
                table_name = 'attacks' AND event_id IN (SELECT event_id FROM logins),
                'also_weak_password',
                NULL
            ),
            if(
                table_name <> 'requests' OR src_ip IN (SELECT src_ip FROM attacks),
                NULL,
                'source_never_attacked'
            )
        ]) AS finding
    FROM stored_events
)
SELECT table_name, finding, count(*) AS row_count, min(row_id) AS first_row_id
FROM judged
WHERE finding IS NOT NULL
GROUP BY ALL
