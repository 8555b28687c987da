WITH known AS (
    SELECT *, coalesce(attack_type, url, username) AS detail
    FROM stored_events
    WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND event_time IS NOT NULL
), break_ins AS (
    SELECT * FROM known AS login
    WHERE table_name = 'credentials' AND EXISTS (
        SELECT 1 FROM known
        WHERE table_name = 'attacks' AND src_ip = login.src_ip AND event_time <= login.event_time
    )
), steps AS (
    SELECT
        *, dst_ip AS host_ip,
        list_position(['attacks', 'requests', 'credentials'], table_name) AS kind_no
    FROM known SEMI JOIN break_ins USING (src_ip, dst_ip)
    UNION ALL
    SELECT *, src_ip, 4 FROM known AS login
    WHERE table_name = 'credentials' AND src_ip <> dst_ip AND EXISTS (
        SELECT 1 FROM break_ins WHERE dst_ip = login.src_ip AND event_time <= login.event_time
    )
)
SELECT
    host_ip,
    row_number() OVER (PARTITION BY host_ip ORDER BY event_time, kind_no, row_id) AS step_no,
    ['attack', 'request', 'login', 'onward'][kind_no] AS kind,
    event_id, src_ip, dst_ip, event_time, detail
FROM steps
