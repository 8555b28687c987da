SELECT
    entry, 'trusted' AS description, prefix_len IS NOT NULL AS is_usable,
    prefix_len, first_number, last_number
FROM list_entries
LEFT JOIN allowlist USING (entry)
WHERE list_name = 'allow'
