WITH cart AS (
    SELECT user_id, session_id,
           count(*) FILTER (activity_type = 'add_to_cart') - count(*) FILTER (activity_type = 'remove_from_cart') AS items_left,
           max(timestamp) FILTER (activity_type = 'add_to_cart') AS last_add
    FROM activity SEMI JOIN pair USING (user_id) WHERE session_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT *, (SELECT min(placed_at) FROM user_order o WHERE o.user_id = c.user_id AND placed_at > last_add + INTERVAL 24 HOUR) AS next_order_at
FROM cart c
WHERE items_left > 0 AND last_add < TIMESTAMPTZ '2025-03-30 00:00:00Z' AND NOT EXISTS (
    SELECT 1 FROM user_order o WHERE o.user_id = c.user_id AND placed_at BETWEEN last_add AND last_add + INTERVAL 24 HOUR
)
