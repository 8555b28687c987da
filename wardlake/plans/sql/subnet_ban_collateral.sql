WITH known AS (SELECT DISTINCT number FROM attacks JOIN valid_addresses ON ip = src_ip),
alerted AS (SELECT number FROM lone_attacks JOIN valid_addresses ON ip = src_ip),
hosts AS (
    SELECT
        number,
        CASE
            WHEN number IN (FROM known) THEN 'known'
            WHEN number IN (FROM alerted) THEN 'new'
            ELSE 'other'
        END AS standing,
        EXISTS (FROM allowlist WHERE number BETWEEN first_number AND last_number) AS is_trusted
    FROM (SELECT DISTINCT (number >> 8 << 8) + unnest(range(256)) AS number FROM known)
),
visits AS (
    SELECT number, 'other' AS standing, event_id
    FROM audit JOIN valid_addresses ON ip = src_ip
    WHERE event_id IS NOT NULL AND coalesce(direction, '10') = '10'
)
SELECT
    format('{}.{}.{}.0/24', number >> 24, number >> 16 & 255, number >> 8 & 255) AS network,
    count(DISTINCT number) FILTER (standing = 'known') AS known_attackers,
    count(DISTINCT number) FILTER (standing = 'new') AS new_attackers,
    count(DISTINCT number) FILTER (event_id IS NOT NULL) AS bystanders,
    count(DISTINCT event_id) AS bystander_requests,
    count(DISTINCT number) FILTER (is_trusted) AS trusted_addresses
FROM hosts LEFT JOIN visits USING (number, standing)
GROUP BY ALL
