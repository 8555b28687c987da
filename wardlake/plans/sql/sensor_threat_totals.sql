SELECT
    event_time::DATE AS event_date,
    count(*) AS threats,
    count(*) FILTER (route = 'weak') AS weak_passwords,
    count(*) FILTER (route = 'unroutable') AS unroutable,
    count(*) FILTER (route = 'private') AS from_private,
    count(*) FILTER (route = 'allowlisted') AS allowlisted,
    count(*) FILTER (route = 'attack') AS attacks
FROM (
    SELECT
        event_time,
        CASE
            WHEN category = '弱口令' THEN 'weak'
            WHEN category IS NULL OR is_external IS NULL THEN 'unroutable'
            WHEN NOT is_external THEN 'private'
            WHEN src_ip IN (SELECT ip FROM coverage) THEN 'allowlisted'
            ELSE 'attack'
        END AS route
    FROM sensor
)
WHERE event_time IS NOT NULL
GROUP BY ALL
