SELECT DISTINCT ON (number)
    number AS event_id, src_ip, dst_ip, event_time, category || ' : ' || signature AS attack_type
FROM (SELECT *, try_cast(event_id AS BIGINT) AS number FROM sensor)
ANTI JOIN coverage ON ip = src_ip
WHERE regexp_full_match(event_id, '[0-9]{1,18}') AND category <> '弱口令' AND is_external
ORDER BY polled_at, arrival_seq
