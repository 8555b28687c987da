SELECT DISTINCT ON (src_ip)
    src_ip, attacks, entry IS NOT NULL AS is_allowlisted, entry AS matched_entry
FROM (SELECT src_ip, count(*) AS attacks FROM attacks WHERE src_ip IS NOT NULL GROUP BY src_ip)
LEFT JOIN coverage ON ip = src_ip
ORDER BY prefix_len DESC, entry
