WITH blocked AS (
    SELECT DISTINCT number
    FROM valid_addresses
    SEMI JOIN attacks ON ip = src_ip
    ANTI JOIN coverage USING (ip)
    WHERE is_external
),
full_networks AS (
    SELECT host_bits, number >> host_bits AS prefix, min(number) AS low, count(*) AS addresses
    FROM (SELECT number, unnest(range(33)) AS host_bits FROM blocked)
    GROUP BY ALL
    HAVING addresses = 1::BIGINT << host_bits
)
SELECT
    format('{}.{}.{}.{}/{}', low >> 24, low >> 16 & 255, low >> 8 & 255, low & 255, 32 - host_bits)
        AS network,
    low AS first_number,
    addresses
FROM full_networks AS half
WHERE NOT EXISTS (
    SELECT 1 FROM full_networks AS whole
    WHERE whole.host_bits = half.host_bits + 1 AND whole.prefix = half.prefix >> 1
)
