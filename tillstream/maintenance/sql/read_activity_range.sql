SELECT user_activity_id, user_id, activity_type, timestamp, session_id, platform, load_timestamp, timestamp::DATE AS event_day
FROM user_activity
WHERE timestamp >= TIMESTAMPTZ '2025-02-14 18:00:00Z' AND timestamp < TIMESTAMPTZ '2025-02-17 06:00:00Z'
