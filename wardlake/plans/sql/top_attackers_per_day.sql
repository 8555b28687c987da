SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, src_ip)::INTEGER AS rank_no,
    src_ip,
    count(*) AS attacks,
    count(DISTINCT attack_type) AS attack_types,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM (SELECT *, event_time::DATE AS event_date FROM attacks)
WHERE src_ip IS NOT NULL AND event_date IS NOT NULL
GROUP BY event_date, src_ip
QUALIFY rank_no <= 10
