SELECT order_id, o.customer_id, placed_at, user_id, session_id, platform, timestamp AS touched_at
FROM current_order o
LEFT JOIN (SELECT * FROM user_activity JOIN pair USING (user_id) WHERE session_id IS NOT NULL) a
    ON a.customer_id = o.customer_id AND timestamp BETWEEN placed_at - INTERVAL 24 HOUR AND placed_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY timestamp DESC, user_id DESC, session_id DESC, platform DESC NULLS LAST) = 1
