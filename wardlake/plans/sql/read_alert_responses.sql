SELECT
    response_id,
    record_no,
    polled_at,
    record ->> '事件ID(eventId)' AS event_id,
    record ->> '事件名称(name)' AS alert_name,
    record ->> '来源IP(srcAddress)' AS src_ip,
    record ->> '目的IP(destAddress)' AS dst_ip,
    event_time,
    record ->> '来源经度(srcGeoLongitude)' AS longitude,
    record ->> '来源纬度(srcGeoLatitude)' AS latitude,
    record ->> '来源地理详细地址(srcGeoAddress)' AS geo_address,
    record ->> '应用协议(appProtocol)' AS service,
    record ->> '来源用户名(srcUserName)' AS username,
    record ->> '密码(passwd)' AS passwd
FROM response_records
WHERE feed = 'alert'
