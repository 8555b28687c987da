SELECT
    event_id,
    concat('service: ', service, ' ,user : ', username, ',pass : ******') AS report_line
FROM logins
WHERE event_time > '2024-01-30' AND event_time < '2024-01-31'
