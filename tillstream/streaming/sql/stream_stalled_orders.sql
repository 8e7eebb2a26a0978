WITH placed AS (
    SELECT order_id, min(publish_time) AS pending_at, min(publish_time) + INTERVAL 72 HOUR AS deadline
    FROM order_event WHERE status = 'pending' GROUP BY order_id
)
SELECT order_id, pending_at,
       first(status ORDER BY publish_time DESC, message_id DESC) FILTER (publish_time <= deadline) AS last_status,
       min(publish_time) FILTER (status IN ('shipped', 'delivered')) AS resolved_at
FROM placed JOIN order_event USING (order_id)
WHERE deadline <= (SELECT max(publish_time) FROM topic_message)
GROUP BY order_id, pending_at
HAVING count(*) FILTER (status IN ('shipped', 'delivered') AND publish_time <= deadline) = 0
