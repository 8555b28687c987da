SELECT
    entry,
    count(DISTINCT threats.event_id) AS hidden_events,
    count(DISTINCT threats.src_ip) AS hidden_sources,
    entry IN (
        SELECT own.entry
        FROM allowlist AS own
        JOIN allowlist AS other
            ON other.first_number <= own.first_number AND other.last_number >= own.last_number
        WHERE other.prefix_len < own.prefix_len OR other.entry < own.entry
    ) AS is_redundant
FROM allowlist
LEFT JOIN coverage USING (entry)
LEFT JOIN sensor AS threats
    ON threats.src_ip = coverage.ip AND event_id IS NOT NULL AND is_external AND category <> '弱口令'
GROUP BY entry
