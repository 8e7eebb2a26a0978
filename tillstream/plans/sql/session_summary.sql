SELECT user_id, session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS activities,
       count(*) FILTER (activity_type = 'view_product') AS views, count(*) FILTER (activity_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (activity_type = 'remove_from_cart') AS cart_removes,
       first(activity_type ORDER BY timestamp, activity_type) FILTER (activity_type IS NOT NULL) AS first_activity,
       last(activity_type ORDER BY timestamp, activity_type) FILTER (activity_type IS NOT NULL) AS last_activity,
       min(platform) AS platform, count(DISTINCT ip_address) AS ip_addresses
FROM activity WHERE session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY user_id, session_id
