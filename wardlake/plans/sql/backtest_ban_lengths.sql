WITH polled AS (
    SELECT src_ip, time_bucket('5 minutes', event_time) AS poll, count(*) AS attacks
    FROM attacks
    WHERE src_ip IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
trials AS (SELECT *, unnest([1, 6, 24, 72, 168]) AS ban_hours FROM polled),
banned AS (
    SELECT DISTINCT
        ban_hours, src_ip, poll + to_minutes(5 * unnest(range(1, 12 * ban_hours + 1))) AS poll
    FROM trials
)
SELECT
    ban_hours,
    sum(attacks)::BIGINT AS attacks,
    sum(if(banned.poll IS NULL, 0, trials.attacks))::BIGINT AS blocked_attacks,
    count(*) FILTER (banned.poll IS NULL) AS bans,
    count(banned.poll) / 12 AS banned_hours,
    blocked_attacks / sum(trials.attacks) AS blocked_share
FROM trials
FULL JOIN banned USING (ban_hours, src_ip, poll)
GROUP BY ban_hours
