SELECT
    format('{}.{}.{}.0/24', number >> 24, number >> 16 & 255, number >> 8 & 255) AS network,
    count(DISTINCT number) AS addresses,
    count(*) AS attacks
FROM attacks
JOIN valid_addresses ON ip = src_ip
GROUP BY ALL
