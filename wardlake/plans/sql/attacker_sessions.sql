WITH marked AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY src_ip ORDER BY event_time, row_id)
            + INTERVAL 1800 SECOND AS starts_session
    FROM requests
    WHERE src_ip IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (starts_session) OVER (PARTITION BY src_ip ORDER BY event_time, row_id)
            AS session_no
    FROM marked
)
SELECT
    src_ip,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS requests,
    count(DISTINCT dst_ip) AS targets,
    count(*) FILTER (status_code >= 400) AS errors,
    first(url ORDER BY event_time, row_id) AS first_url
FROM numbered
GROUP BY src_ip, session_no
