SELECT
    'attack' AS kind,
    event_id,
    concat(
        '[+] 获取态势感知数据', event_id, ',源ip:', src_ip, ',目的ip:', dst_ip,
        ',事件: ', alert_name, ',时间: ', time_text
    ) AS notice
FROM new_attacks
UNION ALL
SELECT 'credential', event_id, concat('[+] 发现', service, '服务存在弱密码账号', username, ',密码为:******')
FROM new_weak_alerts
