WITH gap AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS starts
    FROM activity_message WHERE user_id IS NOT NULL
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
       count(*) FILTER (activity_type = 'add_to_cart') AS cart_adds, count(DISTINCT session_id) AS client_sessions
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM gap)
GROUP BY user_id, visit
