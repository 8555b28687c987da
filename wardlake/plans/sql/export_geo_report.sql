SELECT DISTINCT ON (src_ip)
    src_ip,
    coalesce(longitude, '') AS longitude,
    coalesce(latitude, '') AS latitude,
    coalesce(geo_address, '') AS geo_address,
    concat(src_ip, ',', longitude, ',', latitude, ',', geo_address, ',') AS report_line
FROM attacks
WHERE src_ip IS NOT NULL AND event_time > '2024-01-30' AND event_time < '2024-01-31'
ORDER BY row_id
