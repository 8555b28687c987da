SELECT
    response_id,
    feed,
    make_timestamp(epoch_us(polled_at)) AS polled_at,
    reason,
    length(response_body)::INTEGER AS body_chars
FROM envelopes
WHERE reason IS NOT NULL
