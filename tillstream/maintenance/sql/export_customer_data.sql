WITH listed AS (SELECT customer_id FROM order_header WHERE status = 'cancelled'),
header AS (SELECT DISTINCT * FROM order_header SEMI JOIN listed USING (customer_id)),
child AS (
    SELECT 'item' AS table_name, item_id AS row_id, order_id, batch_id, load_timestamp, product_name AS detail FROM item
    UNION SELECT 'shipping_address', shipping_address_id, order_id, batch_id, load_timestamp, street FROM shipping_address
),
sole_pair AS (SELECT * FROM pair QUALIFY count(*) OVER (PARTITION BY user_id) = 1)
SELECT customer_id, 'order' AS table_name, order_id AS row_id, batch_id, load_timestamp, status AS detail FROM header
UNION ALL SELECT customer_id, table_name, row_id, batch_id, load_timestamp, detail FROM (
    SELECT h.customer_id, c.* FROM child c JOIN header h ON h.batch_id = c.batch_id
    UNION SELECT h.customer_id, c.* FROM child c JOIN header h ON h.order_id = c.order_id
)
UNION ALL SELECT customer_id, 'user_customer_bridge', user_customer_bridge_id, NULL, NULL, user_id
    FROM (SELECT DISTINCT * FROM user_customer_bridge) SEMI JOIN listed USING (customer_id)
UNION ALL SELECT customer_id, 'user_activity', user_activity_id, batch_id, load_timestamp, ip_address
    FROM (SELECT DISTINCT * FROM user_activity) JOIN sole_pair USING (user_id) SEMI JOIN listed USING (customer_id)
