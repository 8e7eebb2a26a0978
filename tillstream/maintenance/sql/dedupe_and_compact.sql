WITH kept AS (
    SELECT 'order' AS table_name, order_date AS day, load_timestamp FROM (SELECT DISTINCT * FROM order_header)
    UNION ALL SELECT 'item', NULL, load_timestamp FROM (SELECT DISTINCT * FROM item)
    UNION ALL SELECT 'shipping_address', NULL, load_timestamp FROM (SELECT DISTINCT * FROM shipping_address)
    UNION ALL SELECT 'inventory', timestamp::DATE, min(load_timestamp) FROM inventory
        GROUP BY inventory_id, product_id, warehouse_id, quantity_change, reason, timestamp
    UNION ALL SELECT 'user_activity', timestamp::DATE, min(load_timestamp) FROM user_activity
        GROUP BY user_id, activity_type, ip_address, user_agent, timestamp, session_id, platform
)
SELECT table_name, day AS partition_day, count(*) - count(load_timestamp) AS rows_before, count(load_timestamp) AS rows_after,
       max(load_timestamp) AS last_loaded
FROM (SELECT * FROM kept UNION ALL SELECT table_name, day, NULL FROM loaded_row)
GROUP BY table_name, day
