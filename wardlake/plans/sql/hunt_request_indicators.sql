WITH tokens AS (
    SELECT
        event_id,
        src_ip,
        part,
        regexp_extract_all(raw_text, '%[0-7][0-9A-Fa-f]|[%+A-Z]|[^%+A-Z]+') AS pieces
    FROM requests
    UNPIVOT (raw_text FOR part IN (url, request_body))
),
decoded AS (
    SELECT
        *,
        array_to_string(list_transform(pieces, lambda piece: CASE
            WHEN piece = '+' THEN ' '
            WHEN regexp_full_match(piece, '%..') THEN lower(decode(unhex(piece[2:])))
            WHEN regexp_full_match(piece, '[A-Z]') THEN lower(piece)
            ELSE piece
        END), '') AS plain_text,
        unnest(['../', '<script', 'union select', ''' or ''']) AS indicator_text
    FROM tokens
)
SELECT
    event_id,
    indicator_text,
    src_ip,
    bool_or(part = 'url') AS in_url,
    bool_or(part = 'request_body') AS in_body
FROM decoded
WHERE contains(plain_text, indicator_text)
GROUP BY ALL
