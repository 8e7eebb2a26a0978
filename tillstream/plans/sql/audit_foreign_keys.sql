SELECT relationship, orphan_value, count(*) AS child_rows, min(load_timestamp) AS first_loaded
FROM (
    SELECT 'item.order_id' AS relationship, order_id AS orphan_value, load_timestamp FROM item ANTI JOIN order_header USING (order_id)
    UNION ALL SELECT 'shipping_address.order_id', order_id, load_timestamp FROM shipping_address ANTI JOIN order_header USING (order_id)
    UNION ALL SELECT 'inventory.product_id', product_id, load_timestamp FROM inventory ANTI JOIN item USING (product_id)
    UNION ALL SELECT 'order_header.customer_id', customer_id, load_timestamp
        FROM order_header ANTI JOIN user_customer_bridge USING (customer_id)
    UNION ALL SELECT 'user_activity.user_id', user_id, load_timestamp FROM user_activity ANTI JOIN user_customer_bridge USING (user_id)
)
WHERE orphan_value IS NOT NULL GROUP BY relationship, orphan_value
