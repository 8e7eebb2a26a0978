SELECT a.user_id, added_at, order_id, customer_id, publish_time AS ordered_at
FROM (
    SELECT DISTINCT user_id, timestamp AS added_at FROM activity_message WHERE activity_type = 'add_to_cart' AND user_id IS NOT NULL
) a
LEFT JOIN (SELECT * FROM order_event JOIN pair USING (customer_id) WHERE status = 'pending' AND order_id IS NOT NULL) o
    ON o.user_id = a.user_id AND publish_time BETWEEN added_at AND added_at + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.user_id, added_at ORDER BY publish_time, message_id) = 1
