WITH sent AS (
    SELECT 'order' AS event_type, message_id, to_json([order_id, customer_id, order_date::VARCHAR, status, (total_amount + 0)::VARCHAR]) AS content
    FROM order_event
    UNION ALL SELECT 'inventory', message_id, to_json([inventory_id, product_id, warehouse_id, quantity_change::VARCHAR, reason, timestamp::VARCHAR])
    FROM stock_event
    UNION ALL SELECT 'user_activity', message_id, to_json([user_id, activity_type, ip_address, user_agent, timestamp::VARCHAR, session_id, platform])
    FROM activity_event
), stored AS (
    SELECT to_json([order_id, customer_id, order_date::VARCHAR, status, (total_amount + 0)::VARCHAR]) AS content FROM order_header
    UNION SELECT to_json([inventory_id, product_id, warehouse_id, quantity_change::VARCHAR, reason, timestamp::VARCHAR]) FROM movement
    UNION SELECT to_json([user_id, activity_type, ip_address, user_agent, timestamp::VARCHAR, session_id, platform]) FROM activity
)
SELECT event_type, count(*) AS deliveries, count(*) - count(DISTINCT message_id) AS redelivered,
       count(DISTINCT message_id) - count(DISTINCT sent.content) AS resent, count(DISTINCT stored.content) AS already_loaded,
       count(DISTINCT sent.content) - count(DISTINCT stored.content) AS new_events
FROM sent LEFT JOIN stored ON stored.content = sent.content GROUP BY event_type
