SELECT session_id, user_id, timestamp, activity_type, ip_address, user_activity_id
FROM user_activity
WHERE session_id != ''
QUALIFY count(DISTINCT user_id) OVER (PARTITION BY session_id) > 1
