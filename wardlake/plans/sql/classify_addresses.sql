SELECT
    ip,
    number AS ip_number,
    CASE is_external WHEN true THEN 'external' WHEN false THEN 'private' ELSE 'invalid' END
        AS ip_kind,
    count(*) FILTER (is_source) AS as_source,
    count(*) FILTER (NOT is_source) AS as_target
FROM (SELECT unnest([src_ip, dst_ip]) AS ip, unnest([true, false]) AS is_source FROM deliveries)
LEFT JOIN valid_addresses USING (ip)
WHERE ip IS NOT NULL
GROUP BY ALL
