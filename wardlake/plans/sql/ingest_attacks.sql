SELECT
    event_id, src_ip, dst_ip, longitude, latitude, geo_address,
    stored_time AS event_time, attack_type, false AS is_new
FROM attacks
UNION ALL
SELECT
    event_id, src_ip, dst_ip,
    if(located, longitude, ''), if(located, latitude, ''), if(located, geo_address, ''),
    event_time, alert_name, true
FROM (SELECT *, (longitude || latitude || geo_address) IS NOT NULL AS located FROM new_attacks)
