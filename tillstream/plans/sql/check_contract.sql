WITH distinct_row AS (
    SELECT DISTINCT 'order' AS table_name, * FROM order_header
    UNION ALL BY NAME SELECT DISTINCT 'item' AS table_name, * FROM item
    UNION ALL BY NAME SELECT DISTINCT 'shipping_address' AS table_name, * FROM shipping_address
    UNION ALL BY NAME SELECT DISTINCT 'inventory' AS table_name, * FROM inventory
    UNION ALL BY NAME SELECT DISTINCT 'user_activity' AS table_name, * FROM user_activity
), cell AS (
    UNPIVOT (SELECT * REPLACE (quantity_change::VARCHAR AS quantity_change) FROM distinct_row)
    ON status, reason, activity_type, platform, quantity_change,
       order_id, customer_id, product_id, inventory_id, warehouse_id, user_id, session_id
    INTO NAME column_name VALUE bad_value
)
SELECT table_name, batch_id, column_name,
       CASE WHEN column_name = 'quantity_change' THEN 'range' WHEN ends_with(column_name, '_id') THEN 'uuid' ELSE 'enum' END AS rule,
       bad_value
FROM cell
WHERE NOT CASE column_name
    WHEN 'status' THEN bad_value IN ('pending', 'processing', 'shipped', 'delivered')
    WHEN 'reason' THEN bad_value IN ('restock', 'sale', 'return', 'damage')
    WHEN 'activity_type' THEN bad_value IN ('login', 'logout', 'view_product', 'add_to_cart', 'remove_from_cart')
    WHEN 'platform' THEN bad_value IN ('web', 'mobile', 'tablet')
    WHEN 'quantity_change' THEN try_cast(bad_value AS BIGINT) BETWEEN -100 AND 100
    ELSE regexp_full_match(bad_value, '(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
END
