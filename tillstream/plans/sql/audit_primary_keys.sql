SELECT * FROM (
    SELECT 'order' AS table_name, order_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
           count(DISTINCT (customer_id, order_date, status, total_amount)) AS distinct_contents FROM order_header t GROUP BY 2
    UNION ALL SELECT 'item', item_id, count(*), count(DISTINCT t),
        count(DISTINCT (product_id, product_name, order_id, quantity, price)) FROM item t GROUP BY 2
    UNION ALL SELECT 'shipping_address', shipping_address_id, count(*), count(DISTINCT t),
        count(DISTINCT (order_id, street, city, country)) FROM shipping_address t GROUP BY 2
    UNION ALL SELECT 'inventory', inventory_id, count(*), count(DISTINCT t),
        count(DISTINCT (product_id, warehouse_id, quantity_change, reason, timestamp)) FROM inventory t GROUP BY 2
    UNION ALL SELECT 'user_activity', user_activity_id, count(*), count(DISTINCT t),
        count(DISTINCT (user_id, activity_type, ip_address, user_agent, timestamp, session_id, platform)) FROM user_activity t GROUP BY 2
    UNION ALL SELECT 'user_customer_bridge', user_customer_bridge_id, count(*), count(DISTINCT t), count(DISTINCT t)
        FROM user_customer_bridge t GROUP BY 2
)
WHERE key_value IS NULL OR row_count > 1
