SELECT
    table_name, event_id, src_ip, stored_time AS event_time,
    if(stored_time < '2024-01-31' AND active.src_ip IS NULL, 'archive', 'live') AS kept_in,
    false AS is_new, NULL AS message
FROM stored_events
LEFT JOIN (SELECT DISTINCT src_ip FROM attacks WHERE event_time >= '2024-01-31') AS active
    USING (src_ip)
UNION ALL
SELECT
    'attacks', event_id, src_ip, event_time, 'live', true,
    concat(
        '[+] 获取态势感知数据', event_id, ',源ip:', src_ip, ',目的ip:', dst_ip,
        ',事件: ', alert_name, ',时间: ', time_text
    )
FROM new_attacks
UNION ALL
SELECT
    'credentials', event_id, src_ip, event_time, 'live', true,
    concat('[+] 发现', service, '服务存在弱密码账号', username, ',密码为:******')
FROM new_weak_alerts
UNION ALL
SELECT
    'requests', event_id, src_ip, event_time, 'live', true,
    concat(
        dst_ip, ' - [', time_text, '] "', http_method, ' ', uri, ' HTTP/1.1" ', status_code, ' ',
        if(http_method = 'POST', concat('- ', stripped_body, ' '), '')
    )
FROM new_requests
